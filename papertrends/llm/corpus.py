"""Helpers for computing a result once per distinct text and joining it back to the input rows."""

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from papertrends.operators.skew import LookupTable, spread_by_row_position


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read the Parquet file or directory at `<data_dir>/<table>.parquet`."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def unique_column_name(purpose: str) -> str:
    """Generate a temporary column name with a random suffix to avoid collisions."""
    return f"{purpose}_{uuid.uuid4().int % 10**12}"


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def digest_of(content: Column) -> Column:
    """Return the SHA-256 digest of a string or binary column, truncated to 128 bits."""
    return F.unhex(F.substring(F.sha2(content, 256), 1, 32))


def text_digest() -> Column:
    """Return the digest of the `text` column, aliased as `digest`."""
    return digest_of(text_or_empty()).alias("digest")


def join_by_digest(
    df: DataFrame, results: DataFrame, how: str = "left", digest: Column | None = None
) -> DataFrame:
    """Join `df` to a materialized table with one row per `digest` (the text digest by default).

    `results` is broadcast if its measured size is small enough. Otherwise, hot keys are salted.
    """
    join_key = unique_column_name("digest")
    results = results.withColumnRenamed("digest", join_key)
    keyed_df = df.withColumn(join_key, text_digest() if digest is None else digest)
    keyed_df = keyed_df.drop(*(name for name in results.columns if name != join_key))
    return (
        LookupTable(results, [join_key])
        .join(keyed_df, spread_by_row_position(), how)
        .drop(join_key)
    )


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of a struct as a column, evaluating the struct once."""
    temp_name = unique_column_name("result")
    df = df.withColumn(temp_name, struct_col)
    fields = df.schema[temp_name].dataType.names
    return df.withColumns({field: F.col(temp_name)[field] for field in fields}).drop(
        temp_name
    )
