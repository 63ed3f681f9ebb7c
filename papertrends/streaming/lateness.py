"""Monitoring for works that arrive after their week's scheduled run."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from papertrends.functions.dates import (
    RUN_DUE_DAYS,
    distinct_dates,
    published_date,
    week_start,
)
from papertrends.schemas import WEEK_COLUMN
from papertrends.sources.store import Store, Table
from papertrends.streaming.runner import start
from papertrends.workspace import Staging

LATE_ARRIVAL = Table(
    "late_arrival",
    "api_name string, week_start_date date, works bigint, late_works bigint, max_days_late int",
    WEEK_COLUMN,
)


def count_late_arrivals(works: DataFrame) -> DataFrame:
    """Count all works and those staged after the run was due, per source and publication week."""
    delay_days = F.datediff(F.col("staged_at").cast("date"), WEEK_COLUMN) - RUN_DUE_DAYS
    return (
        works.withColumn(WEEK_COLUMN, week_start(published_date("published")))
        .where(f"{WEEK_COLUMN} IS NOT NULL")
        .withColumn("days_late", F.greatest(delay_days, F.lit(0)))
        .groupBy("api_name", WEEK_COLUMN)
        .agg(
            F.count("*").alias("works"),
            F.expr("count_if(days_late > 0) AS late_works"),
            F.max("days_late").alias("max_days_late"),
        )
    )


def track_late_arrivals(
    store: Store, works: DataFrame, checkpoint: str, interval: str | None = None
) -> StreamingQuery:
    """Upsert lateness metrics into `LATE_ARRIVAL`. Streaming state is one row per source and week."""
    table = LATE_ARRIVAL.name

    def upsert_batch(metrics: DataFrame, _: int) -> None:
        with Staging(store.spark) as staging:
            changed = staging.pin(metrics)
            weeks = distinct_dates(changed, WEEK_COLUMN)
            unchanged = store.read(table, weeks).join(
                changed, ["api_name", WEEK_COLUMN], "left_anti"
            )
            merged = changed.unionByName(unchanged.select(changed.columns))
            store.commit({table: merged}, replaced={table: weeks})

    return start(count_late_arrivals(works), checkpoint, upsert_batch, interval)
