"""Skew-resistant joins for data in which one key accounts for a large share of the rows.

Adaptive query execution (AQE) alone isn't enough. It can't split a join where one side is
aggregated on the join key, and it measures skew in bytes, so it misses hot keys that compress well.
"""

import math
from collections.abc import Mapping, Sequence
from typing import Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from papertrends.schemas import PAPER_KEY

SpreadBy = Sequence[Column | str]

KEY_BUCKETS = 65_536
MIN_ROWS_PER_SALT = 25_000
MAX_ROWS_PER_SALT = 5_000_000
BROADCAST_BYTES = 32 * 1024 * 1024

_SALT = "_salt_of_hot_key"
_SHORT_MAP = 64


def salts_per_bucket(sizes: Mapping[int, int]) -> dict[int, int]:
    """Return the number of salts for each skewed bucket, given the row counts of the large buckets.

    Rows in excess of the median bucket size are attributed to hot keys. The target rows per salt is
    the median bucket size, clamped to fixed bounds so it doesn't grow indefinitely with the table.
    """
    sizes_desc = sorted(sizes.values(), reverse=True)
    median = sizes_desc[KEY_BUCKETS // 2] if len(sizes_desc) > KEY_BUCKETS // 2 else 0
    rows_per_salt = min(max(median, MIN_ROWS_PER_SALT), MAX_ROWS_PER_SALT)
    salt_counts = {
        bucket: math.ceil((size - median) / rows_per_salt)
        for bucket, size in sizes.items()
    }
    return {bucket: count for bucket, count in salt_counts.items() if count > 1}


class SaltedJoin:
    """A salted join of `df`, or any subset of it, to tables with few rows per key.

    The constructor counts rows in a fixed number of hash buckets. Rows in skewed buckets are salted
    by hashing the `spread_by` columns, which must vary within a key, and the other side's rows in
    those buckets are replicated for each salt. If no bucket is skewed, a regular join is used.
    Pass `count`, an upper bound on rows per key, to skip counting for small inputs. Streaming
    DataFrames can't be counted and aren't salted.
    """

    def __init__(
        self,
        df: DataFrame,
        keys: Sequence[str],
        spread_by: SpreadBy,
        count: int | None = None,
    ):
        self._keys = list(keys)
        self._spread_by = list(spread_by)
        large_buckets = (
            df.groupBy(self._bucket()).count().where(f"count > {MIN_ROWS_PER_SALT}")
        )
        needs_counting = not df.isStreaming and (
            count is None or count > MIN_ROWS_PER_SALT
        )
        self._salts = (
            salts_per_bucket(dict(large_buckets.collect())) if needs_counting else {}
        )

    @classmethod
    def from_counts(
        cls, counts: DataFrame, keys: Sequence[str], spread_by: SpreadBy, count: str
    ) -> Self:
        """Build the join from precomputed per-key counts in column `count`, avoiding a data scan."""
        join = cls(counts, keys, spread_by, count=0)
        bucket_sizes = counts.groupBy(join._bucket()).agg(F.sum(count).alias("rows"))
        join._salts = salts_per_bucket(
            dict(bucket_sizes.where(f"rows > {MIN_ROWS_PER_SALT}").collect())
        )
        return join

    def _bucket(self) -> Column:
        return F.pmod(F.hash(*self._keys), F.lit(KEY_BUCKETS))

    def _salt_count(self) -> Column:
        """Look up the bucket's salt count. Spark scans maps linearly, so large ones use an array."""
        if len(self._salts) <= _SHORT_MAP:
            entries = ", ".join(
                f"{bucket}, {num_salts}" for bucket, num_salts in self._salts.items()
            )
            return F.coalesce(
                F.try_element_at(F.expr(f"map({entries})"), self._bucket()), F.lit(1)
            )
        counts = [self._salts.get(bucket, 1) for bucket in range(KEY_BUCKETS)]
        return F.from_json(F.lit(str(counts)), "array<int>")[self._bucket()]

    def join(
        self,
        df: DataFrame,
        right_df: DataFrame,
        how: str = "inner",
        tasks: int | None = None,
    ) -> DataFrame:
        """Join on the keys (inner, left, left_semi or left_anti), in `tasks` partitions if given."""
        keys = self._keys
        if self._salts:
            num_salts = self._salt_count()
            keys = [*keys, _SALT]
            df = df.withColumn(_SALT, F.pmod(F.hash(*self._spread_by), num_salts))
            right_df = right_df.withColumn(
                _SALT, F.explode(F.sequence(F.lit(0), num_salts - 1))
            )
        if tasks:
            df = df.repartition(tasks, *keys)
            right_df = right_df.repartition(tasks, *keys)
        joined = df.join(right_df, keys, how)
        return joined.drop(_SALT) if self._salts else joined

    def with_least(self, df: DataFrame, name: str, value: Column) -> DataFrame:
        """Add column `name` with the minimum `value` per key. Keys must not be null.

        Non-skewed keys use a window, which needs one shuffle. Hot keys are aggregated and joined back.
        """
        min_value = F.min(value).over(Window.partitionBy(*self._keys))
        if not self._salts:
            return df.withColumn(name, min_value)
        is_skewed = self._salt_count() > 1
        skewed_df = df.where(is_skewed)
        joined = self.join(
            skewed_df, skewed_df.groupBy(*self._keys).agg(F.min(value).alias(name))
        )
        return df.where(~is_skewed).withColumn(name, min_value).unionByName(joined)


def salted_join(
    df: DataFrame,
    right_df: DataFrame,
    keys: Sequence[str],
    spread_by: SpreadBy,
    how: str = "inner",
) -> DataFrame:
    """Run a one-off `SaltedJoin`. `df` is read twice, so it should be materialised or cheap to compute."""
    return SaltedJoin(df, keys, spread_by).join(df, right_df, how)


def spread_by_row_position(*columns: str) -> SpreadBy:
    """Return `spread_by` columns that include the partition ID, for data with exact duplicates.

    Unlike a random salt, this assigns the same salts when a failed task is retried.
    """
    return [*columns, F.spark_partition_id()]


def join_children(
    children: DataFrame, papers: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join author or journal rows to their paper's columns, salting papers with many child rows."""
    return salted_join(children, papers, PAPER_KEY, spread_by_row_position("name"), how)


class LookupTable:
    """A stored, usually small table. Joins broadcast it up to `BROADCAST_BYTES` and salt otherwise."""

    def __init__(self, table: DataFrame, keys: Sequence[str]):
        self._table = table
        self._keys = list(keys)
        (size_bytes,) = table.agg(
            F.sum(F.octet_length(F.to_json(F.struct("*"))))
        ).first()
        self._is_small = (size_bytes or 0) <= BROADCAST_BYTES

    def join(self, df: DataFrame, spread_by: SpreadBy, how: str = "inner") -> DataFrame:
        """Join `df` to the lookup table, using `salted_join` if it is too large to broadcast."""
        if self._is_small:
            return df.join(F.broadcast(self._table), self._keys, how)
        return salted_join(df, self._table, self._keys, spread_by, how)

    def join_unsalted(self, df: DataFrame, how: str = "inner") -> DataFrame:
        """Join without scanning for hot keys. Use when `df` is known to have few rows per key."""
        table = F.broadcast(self._table) if self._is_small else self._table
        return df.join(table, self._keys, how)
