"""Helpers for starting streaming jobs and replaying static tables through them."""

from collections.abc import Callable
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from papertrends.workspace import Staging

DEFAULT_DELIVERY_COUNT = 2

# Takes the input stream and a checkpoint folder, and starts the query.
StreamingJob = Callable[[DataFrame, str], StreamingQuery]


def read_landing_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType | str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet files from a landing folder, oldest first.

    Jobs that keep the first occurrence of a record sort each batch themselves. Across batches they
    rely on files arriving in order, so set `files_per_batch` only if each file holds a contiguous
    range of the sort order.
    """
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def start(
    stream: DataFrame,
    checkpoint: str,
    process_batch: Callable[[DataFrame, int], None],
    interval: str | None = None,
) -> StreamingQuery:
    """Start an update-mode `foreachBatch` query. `process_batch` must be idempotent.

    With an `interval` such as '5 minutes', the query runs indefinitely. Without one, it processes
    all available data and stops, resuming from the checkpoint when it is restarted.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = stream.writeStream.outputMode("update").option(
        "checkpointLocation", checkpoint
    )
    return writer.foreachBatch(process_batch).trigger(**trigger).start()


def replay(
    df: DataFrame,
    job: StreamingJob,
    arrival_order: Column | None = None,
    deliveries: int = DEFAULT_DELIVERY_COUNT,
) -> None:
    """Write `df` to a landing folder in batches, restarting the job from its checkpoint for each.

    Batches are consecutive ranges of `arrival_order`, a non-null numeric column. If it is omitted,
    rows arrive in arbitrary order.
    """
    spark = df.sparkSession
    arrival_order = F.xxhash64(*df.columns) if arrival_order is None else arrival_order
    probabilities = [i / deliveries for i in range(1, deliveries + 1)]
    (quantiles,) = df.agg(
        F.percentile_approx(arrival_order, probabilities, 100)
    ).first()
    split_points = sorted(set((quantiles or [])[:-1]))
    with Staging(spark) as staging:
        landing_path = staging.new_path()
        checkpoint = staging.new_path()
        for lower_bound, upper_bound in pairwise([None, *split_points, None]):
            batch = df if lower_bound is None else df.where(arrival_order > lower_bound)
            batch = (
                batch
                if upper_bound is None
                else batch.where(arrival_order <= upper_bound)
            )
            batch.write.mode("append").parquet(landing_path)
            job(
                read_landing_stream(spark, landing_path, df.schema), checkpoint
            ).awaitTermination()
