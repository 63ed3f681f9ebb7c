"""Readers for the input tables, stored in one directory as a Parquet file or folder per table."""

from pyspark.sql import DataFrame, SparkSession

from papertrends import schemas
from papertrends.operators.stop_words import StopWords
from papertrends.sources.pages import tag_with_source
from papertrends.workspace import get_file_count_and_size

SMALL_TABLE_BYTES = 256 * 1024 * 1024


class InputTables:
    """Reads `<data_dir>/<table>.parquet` with the table's declared schema."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self._data_dir = data_dir

    def _path(self, table: str) -> str:
        return f"{self._data_dir}/{table}.parquet"

    def read(self, table: str) -> DataFrame:
        """Read a table without repartitioning it."""
        return self.spark.read.schema(schemas.INPUT_TABLES[table]).parquet(
            self._path(table)
        )

    def read_on_all_cores(self, table: str, *key_columns: str) -> DataFrame:
        """Read a table with enough parallelism for expensive per-row work, such as parsing.

        A small table with few files would leave most cores idle, so it is repartitioned by key.
        Other tables already have enough input splits and aren't shuffled.
        """
        df = self.read(table)
        parallelism = self.spark.sparkContext.defaultParallelism
        file_count, size_bytes = get_file_count_and_size(self.spark, self._path(table))
        is_small = file_count < parallelism and size_bytes <= SMALL_TABLE_BYTES
        return df.repartition(parallelism, *key_columns) if is_small else df

    def stored(self, *names: str) -> dict[str, DataFrame]:
        """Read the given legacy store tables (all four by default), keyed by store table name."""
        return {
            name: self.read(schemas.STORE_TO_INPUT_TABLE[name])
            for name in names or schemas.STORE_TO_INPUT_TABLE
        }

    @property
    def papers(self) -> DataFrame:
        return self.read("stored_papers")

    @property
    def papers_to_tokenize(self) -> DataFrame:
        return self.read_on_all_cores("stored_papers", *schemas.PAPER_KEY)

    @property
    def authors(self) -> DataFrame:
        return self.read("stored_authors")

    @property
    def journals(self) -> DataFrame:
        return self.read("stored_journals")

    @property
    def keywords(self) -> DataFrame:
        return self.read("stored_keywords")

    @property
    def works(self) -> DataFrame:
        return self.read("staged_works")

    @property
    def works_to_tokenize(self) -> DataFrame:
        return self.read_on_all_cores("staged_works", "seq")

    @property
    def removals(self) -> DataFrame:
        return self.read("paper_removals")

    @property
    def labelled_titles(self) -> DataFrame:
        return self.read_on_all_cores("labelled_titles", "title_id")

    @property
    def json_pages(self) -> DataFrame:
        return tag_with_source(
            self.read_on_all_cores("json_pages", "page_id"), schemas.JSON_SOURCE
        )

    @property
    def atom_pages(self) -> DataFrame:
        return tag_with_source(
            self.read_on_all_cores("atom_pages", "page_id"), schemas.ATOM_SOURCE
        )

    @property
    def pages(self) -> DataFrame:
        return self.json_pages.unionByName(self.atom_pages)

    @property
    def stop_words(self) -> StopWords:
        return StopWords(self.read("stop_words"))
