"""Lossless JSON and CSV readers and writers for exchanging data with other jobs.

All writers fail if the output directory already exists.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from papertrends import schemas

KEYWORD_SUMMARY_SCHEMA = "week_start_date date, n int, top_words_dict map<string, bigint>, total_week_count bigint"

_JSON_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]"}

# RFC 4180 quoting. A null is an empty field, and an empty string is a pair of quotes.
_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_works_json(works: DataFrame, path: str) -> None:
    """Write works as `{"results": [work]}` documents, one per line, without a shuffle."""
    documents = works.select(F.array(F.struct("*")).alias("results"))
    documents.write.options(**_JSON_OPTIONS).json(path, ignoreNullFields=False)


def read_works_json(spark: SparkSession, path: str) -> DataFrame:
    """Read JSON Lines of the form `{"results": [work, ...]}` into one row per work."""
    reader = spark.read.schema(f"results array<struct<{schemas.WORK_SCHEMA}>>").options(
        **_JSON_OPTIONS
    )
    return reader.json(path, mode="FAILFAST").select(F.inline("results"))


def write_csv(rows: DataFrame, path: str) -> None:
    """Write a flat table as CSV files, each with a header line."""
    rows.write.options(**_CSV_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read files written by `write_csv`, distinguishing null from '', 'NA' and 'NaN'."""
    # Spark reads empty fields and fields equal to nullValue as null. The default nullValue would
    # turn empty strings into nulls, so use a random value that won't occur in the data.
    reader = spark.read.schema(schema).options(**_CSV_OPTIONS)
    return reader.csv(path, multiLine=True, nullValue=uuid.uuid4().hex, mode="FAILFAST")


def write_weekly_titles(titles: DataFrame, path: str) -> None:
    """Write (week_start_date, title) rows as JSON, partitioned by week."""
    titles.hint("rebalance", "week_start_date").write.partitionBy(
        "week_start_date"
    ).json(path)


def write_keyword_summaries(summaries: DataFrame, path: str) -> None:
    """Write one JSON document per week and n-gram size."""
    summaries.write.json(path)


def read_keyword_summaries(spark: SparkSession, path: str) -> DataFrame:
    """Read files written by `write_keyword_summaries`."""
    return spark.read.schema(KEYWORD_SUMMARY_SCHEMA).json(path, mode="FAILFAST")
