"""Deduplicate incoming works to enforce the store's unique constraints on key and title.

The rule is sequential: in order of arrival, a work is accepted unless a stored or accepted paper
has the same key or exactly the same title. Null titles never conflict, and a rejected work blocks
nothing. Given (1, A), (2, A), (2, B), the first and third are accepted, so deduplicating by key
and then by title would give the wrong result.

This is a greedy matching of keys to titles, computed in parallel as in Blelloch, Fineman and Shun,
"Greedy Sequential Maximal Independent Set and Matching are Parallel on Average" (SPAA 2012).
A *claim* is a work's `arrival`, key and title. `arrival` is unique and of any sortable type.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from papertrends import schemas
from papertrends.operators.flatten import with_paper_columns
from papertrends.operators.graph import with_components
from papertrends.operators.ranking import top_k
from papertrends.operators.skew import LookupTable, SaltedJoin
from papertrends.operators.unions import union_by_name
from papertrends.schemas import PAPER_KEY
from papertrends.workspace import Staging

CLAIM = ["arrival", *PAPER_KEY, "title"]
SCAN_ROWS = 200_000
BROADCAST_HASHES = 2_000_000

# Keep contracting while each round leaves at most this fraction of the claims with multiple conflicts.
_MAX_SHARE_LEFT = 0.9


def prepare_candidates(
    works: DataFrame, arrival: Column | None = None, keep: Sequence[str] = ()
) -> DataFrame:
    """Select the columns required to load works. Arrival order defaults to `seq`."""
    arrival = F.col("seq") if arrival is None else arrival
    paper_columns = schemas.column_names(schemas.PAPER_SCHEMA)
    return with_paper_columns(works).select(
        arrival.alias("arrival"), "seq", *paper_columns, "authors", "journals", *keep
    )


class _ConflictJoins:
    """Salted joins of claims on key and on title. Titles like 'Editorial' cause heavy skew."""

    def __init__(self, claims: DataFrame):
        self._count = claims.count()
        self.on_key = SaltedJoin(claims, PAPER_KEY, ["arrival"], self._count)
        self.on_title = SaltedJoin(claims, ["title"], ["arrival"], self._count)

    def with_verdict(self, claims: DataFrame, papers: DataFrame) -> DataFrame:
        def select_stored(columns: list[str], flag_column: str) -> DataFrame:
            existing = papers.select(columns)
            # An incoming batch is usually much smaller than the store. Broadcast its hashes to
            # prefilter the scan, so that only likely matches are shuffled and compared exactly.
            if self._count <= BROADCAST_HASHES:
                row_hash = F.xxhash64(*columns)
                claim_hashes = F.broadcast(claims.select(row_hash.alias("claimed")))
                existing = existing.join(
                    claim_hashes, row_hash == F.col("claimed"), "left_semi"
                )
            return existing.distinct().withColumn(flag_column, F.lit(True))

        flagged = self.on_key.join(
            claims, select_stored(PAPER_KEY, "key_stored"), "left"
        )
        flagged = self.on_title.join(
            flagged, select_stored(["title"], "title_stored"), "left"
        )
        verdict_sql = """
            CASE WHEN api_id IS NULL THEN 'no_id'
                 WHEN key_stored AND title_stored THEN 'key_and_title'
                 WHEN key_stored THEN 'key'
                 WHEN title_stored THEN 'title'
                 ELSE 'new' END AS verdict
        """
        return flagged.selectExpr(*claims.columns, verdict_sql)

    def unblocked(self, claims: DataFrame, accepted: DataFrame) -> DataFrame:
        unmatched_by_key = self.on_key.join(
            claims, accepted.select(PAPER_KEY), "left_anti"
        )
        return self.on_title.join(
            unmatched_by_key, accepted.select("title"), "left_anti"
        )

    def with_holders(
        self, claims: DataFrame, keys: DataFrame, titles: DataFrame
    ) -> DataFrame:
        """Look up `key_holder` and `title_holder` in tables with one `arrival` per key or title."""
        key_holders = keys.selectExpr(*PAPER_KEY, "arrival AS key_holder")
        title_holders = titles.selectExpr("title", "arrival AS title_holder")
        joined = self.on_key.join(claims, key_holders, "left")
        return self.on_title.join(joined, title_holders, "left")


def _filter_first_by_key_and_title(claims: DataFrame) -> DataFrame:
    """Return the claims that are earliest for both their key and title, and so always accepted."""
    first_by_key = claims.groupBy(*PAPER_KEY).agg(
        F.min("arrival").alias("arrival"), F.min_by("title", "arrival").alias("title")
    )
    first_by_title = (
        claims.where("title IS NOT NULL")
        .groupBy("title")
        .agg(F.min("arrival").alias("arrival"))
        .selectExpr("arrival", "true AS title_won")
    )
    joined = first_by_key.join(first_by_title, "arrival", "left")
    return joined.where("title IS NULL OR title_won").select(CLAIM)


def _hopeful(claims: DataFrame, joins: _ConflictJoins) -> DataFrame:
    """Prune claims that will be rejected regardless of how the others are resolved.

    A later duplicate of a (key, title) pair is never accepted. The first claim on a title can't be
    blocked on that title, so either it or an earlier claim takes its key, and later claims on the
    key are rejected. The same holds with key and title swapped. This removes dead-end branches
    from conflict chains.
    """
    first_arrival = F.min("arrival").alias("arrival")

    def select_first(
        df: DataFrame, keys: Sequence[str], value_columns: Sequence[str]
    ) -> DataFrame:
        first_values = (
            F.min_by(column, "arrival").alias(column) for column in value_columns
        )
        return df.groupBy(*keys).agg(first_arrival, *first_values)

    titled = claims.where("title IS NOT NULL")
    untitled = claims.where("title IS NULL")
    no_title_conflict = select_first(titled, ["title"], PAPER_KEY).unionByName(untitled)
    no_key_conflict = select_first(claims, PAPER_KEY, ["title"])
    joined = joins.with_holders(
        claims.groupBy(*PAPER_KEY, "title").agg(first_arrival),
        no_title_conflict.groupBy(*PAPER_KEY).agg(first_arrival),
        no_key_conflict.groupBy("title").agg(first_arrival),
    )
    return joined.where("arrival = least(arrival, key_holder, title_holder)").select(
        CLAIM
    )


def _filter_single_conflict_claims(claims: DataFrame) -> DataFrame:
    """Return the claims that conflict with at most one earlier claim, identified by `rival`."""

    def link_first_two(
        df: DataFrame, keys: Sequence[str], output_column: str
    ) -> DataFrame:
        previous = F.lag("arrival").over(Window.partitionBy(*keys).orderBy("arrival"))
        return top_k(df, keys, ["arrival"], 2).select(
            "arrival", previous.alias(output_column)
        )

    by_title = link_first_two(
        claims.where("title IS NOT NULL"), ["title"], "by_title"
    ).unionByName(
        claims.where("title IS NULL").select("arrival"), allowMissingColumns=True
    )
    joined = link_first_two(claims, PAPER_KEY, "by_key").join(by_title, "arrival")
    single_conflict = joined.where("by_key IS NULL OR by_title IS NULL")
    return single_conflict.selectExpr("arrival", "coalesce(by_key, by_title) AS rival")


def _doubled(links: DataFrame) -> DataFrame:
    """Run one pointer-doubling step, dropping claims that depend on an unresolvable claim."""
    next_links = links.toDF("rival", "next_rival", "next_agrees")
    two_hop_links = links.join(next_links, "rival").selectExpr(
        "arrival", "next_rival", "agrees = next_agrees"
    )
    return links.where("rival IS NULL").union(two_hop_links)


def _resolve_linear_chains(
    claims: DataFrame, conflicts: DataFrame, staging: Staging
) -> DataFrame:
    """Return the accepted claims of all linear conflict chains, in O(log(chain length)) passes.

    A claim with one conflict is accepted if and only if its `rival` is rejected. Pointer doubling
    follows each chain to its conflict-free root, tracking in `agrees` whether a claim has the same
    outcome as the claim it points to.
    """
    links = conflicts.selectExpr("*", "rival IS NULL AS agrees")
    while not links.where("rival IS NOT NULL").isEmpty():
        links = staging.pin(_doubled(links))
    return claims.join(links.where("agrees"), "arrival", "left_semi")


def _assign_independent_groups(
    claims: DataFrame, lanes: int, staging: Staging
) -> DataFrame:
    """Add `lane`, a hash bucket of the connected component, so that lanes are independent."""
    nodes = staging.pin(claims.withColumn("node", F.monotonically_increasing_id()))
    conflict_keys_sql = "stack(2, array(api_name, api_id), array(title)) AS wanted"
    memberships = nodes.selectExpr("node", conflict_keys_sql).where(
        "wanted[0] IS NOT NULL"
    )
    components = with_components(nodes, memberships, ["wanted"], staging)
    return components.selectExpr(*CLAIM, f"pmod(hash(component), {lanes}) AS lane")


def _partition_by_arrival(
    claims: DataFrame, parts: int, joins: _ConflictJoins, staging: Staging
) -> DataFrame:
    """Range-partition by lane and arrival into roughly equal `parts`, and stage by `slice`.

    Each slice gets its own directory, and slices are numbered from 0 within each lane.
    `last_slice` is the last slice that contains a claim with the same key or title.
    """
    partitioned = claims.repartitionByRange(parts, "lane", "arrival")
    partitioned = staging.pin(partitioned.withColumn("part", F.spark_partition_id()))
    lane_starts = staging.pin(
        partitioned.groupBy("lane").agg(F.min("part").alias("lane_start"))
    )
    key_ends = partitioned.groupBy(*PAPER_KEY).agg(F.max("part").alias("key_end"))
    title_ends = partitioned.groupBy("title").agg(F.max("part").alias("title_end"))

    with_bounds = LookupTable(lane_starts, ["lane"]).join(partitioned, ["arrival"])
    with_bounds = joins.on_key.join(with_bounds, key_ends, "left")
    sliced = joins.on_title.join(with_bounds, title_ends, "left").selectExpr(
        *CLAIM,
        "lane",
        "greatest(key_end, title_end) - lane_start AS last_slice",
        "part - lane_start AS slice",
    )
    return staging.pin(sliced.repartition("lane", "slice"), "slice")


def _scan_in_order(claims: DataFrame, lanes: int) -> DataFrame:
    """Deduplicate claims sequentially in arrival order. Each lane must fit in a single task."""

    def deduplicate_partition(batches):
        seen_keys, seen_titles = set(), set()
        for batch in batches:
            mask = []
            columns = (
                batch[name].to_pylist() for name in ("api_name", "api_id", "title")
            )
            for source, api_id, title in zip(*columns):
                mask.append(
                    (source, api_id) not in seen_keys
                    and (title is None or title not in seen_titles)
                )
                if mask[-1]:
                    seen_keys.add((source, api_id))
                    seen_titles.add(title)
            yield batch.filter(mask)

    sorted_claims = claims.repartition(lanes, "lane").sortWithinPartitions("arrival")
    return sorted_claims.mapInArrow(deduplicate_partition, sorted_claims.schema)


def _winners_by_slice(
    claims: DataFrame, count: int, joins: _ConflictJoins, staging: Staging
) -> Iterator[DataFrame]:
    """Yield the accepted claims one slice at a time, processing all lanes in parallel.

    Each pass reads only its own slice and the previously accepted claims that can still conflict.
    """
    num_partitions = math.ceil(count / SCAN_ROWS)
    sliced = _partition_by_arrival(
        _assign_independent_groups(claims, 2 * num_partitions, staging),
        num_partitions,
        joins,
        staging,
    )
    lanes_per_slice = sliced.groupBy("slice").agg(F.count_distinct("lane")).collect()
    active_claims = sliced.limit(0)
    for slice_id, num_lanes in sorted(lanes_per_slice):
        in_slice = F.col("slice") == slice_id
        active_claims = active_claims.where(F.col("last_slice") >= slice_id)
        accepted = _scan_in_order(
            joins.unblocked(sliced.where(in_slice), active_claims), num_lanes
        )
        active_claims = staging.pin(active_claims.unionByName(accepted))
        yield active_claims.where(in_slice).select(CLAIM)


def _deduplicate_first_wins(
    claims: DataFrame, joins: _ConflictJoins, staging: Staging
) -> DataFrame:
    """Deduplicate claims on key and title in arrival order, and return the accepted ones.

    One parallel pass resolves all simple duplicates and leaves only conflict chains. While these
    are too large for one task, they are contracted as in Miller and Reif's parallel tree
    contraction: dead-end branches are pruned, and linear chains are resolved by pointer doubling.
    Each round leaves at most about half of a tree's branch nodes. Cross-linked chains, such as
    ladder graphs, barely shrink, so they are bucketed into lanes and scanned sequentially.
    """
    accepted = []

    def accept_claims(
        pending: DataFrame, newly_accepted: DataFrame
    ) -> tuple[DataFrame, int]:
        accepted.append(staging.pin(newly_accepted))
        remaining = staging.pin(joins.unblocked(pending, accepted[-1]))
        return remaining, remaining.count()

    claims, num_pending = accept_claims(
        claims.select(CLAIM), _filter_first_by_key_and_title(claims)
    )
    num_branches = math.inf
    while num_pending > SCAN_ROWS:
        pruned = staging.pin(_hopeful(claims, joins))
        conflicts = staging.pin(_filter_single_conflict_claims(pruned))
        prev_num_branches = num_branches
        num_branches = pruned.count() - conflicts.count()
        if num_branches > prev_num_branches * _MAX_SHARE_LEFT:
            break
        claims, num_pending = accept_claims(
            pruned, _resolve_linear_chains(pruned, conflicts, staging)
        )
    if num_pending > SCAN_ROWS:
        accepted += _winners_by_slice(claims, num_pending, joins, staging)
    elif num_pending:
        deduplicated = _scan_in_order(claims.withColumn("lane", F.lit(0)), lanes=1)
        accepted.append(staging.pin(deduplicated.select(CLAIM)))
    return union_by_name(accepted)


def check_against_store(claims: DataFrame, papers: DataFrame) -> DataFrame:
    """Check claims against the stored papers and add the result as `verdict`.

    The verdict is 'no_id' if the id is null; 'key_and_title', 'key' or 'title' depending on what is
    already stored; and 'new' otherwise. Claims aren't compared with each other. They are read
    several times, so should be materialized first.
    """
    return _ConflictJoins(claims).with_verdict(claims, papers)


@dataclass(frozen=True)
class AdmissionResult:
    """The `accepted` candidates with all their columns, and the `rejected` claims with reasons."""

    accepted: DataFrame
    _checked: DataFrame
    _clashes: _ConflictJoins

    @property
    def rejected(self) -> DataFrame:
        """The rejected claims, each with the first `reason` that applies.

        The reasons are 'no_id', 'stored_key', 'stored_title', 'repeated_key' and 'repeated_title'.
        For the last two, `blocked_by` is the arrival of the earlier accepted candidate with the
        same key or title.
        """
        rejected_claims = self._checked.join(self.accepted, "arrival", "left_anti")
        reason_sql = """
            CASE WHEN verdict = 'no_id' THEN 'no_id'
                 WHEN verdict IN ('key', 'key_and_title') THEN 'stored_key'
                 WHEN verdict = 'title' THEN 'stored_title'
                 WHEN key_holder < arrival THEN 'repeated_key'
                 ELSE 'repeated_title' END
        """
        blocked_by_sql = (
            "decode(reason, 'repeated_key', key_holder, 'repeated_title', title_holder)"
        )
        joined = self._clashes.with_holders(
            rejected_claims, self.accepted, self.accepted
        )
        with_reason = joined.withColumn("reason", F.expr(reason_sql))
        return with_reason.selectExpr(
            *CLAIM, "reason", f"{blocked_by_sql} AS blocked_by"
        )


def admit_candidates(
    works: DataFrame, papers: DataFrame, staging: Staging
) -> AdmissionResult:
    """Deduplicate candidates against the stored papers and against each other.

    `works` is the materialized output of `prepare_candidates`. Only the claim columns are shuffled
    while resolving conflicts. The result is valid for the lifetime of `staging`.
    """
    claims = works.select(CLAIM)
    joins = _ConflictJoins(claims)
    checked = staging.pin(joins.with_verdict(claims, papers))
    accepted = _deduplicate_first_wins(
        checked.where("verdict = 'new'"), joins, staging
    ).select("arrival")
    return AdmissionResult(
        staging.pin(works.join(accepted, "arrival", "left_semi")), checked, joins
    )


def outcomes(claims: DataFrame, staging: Staging) -> DataFrame:
    """Resolve conflicts among materialized claims. Add `accepted` and `blocked_by`, the arrival of
    the earliest previously accepted claim with the same key or title.
    """
    joins = _ConflictJoins(claims)
    accepted = _deduplicate_first_wins(
        claims.where("api_id IS NOT NULL"), joins, staging
    )
    joined = joins.with_holders(claims, accepted, accepted)
    return joined.withColumn(
        "holder", F.least("key_holder", "title_holder")
    ).selectExpr(
        *claims.columns,
        "key_holder <=> arrival AS accepted",
        "if(api_id IS NOT NULL AND holder < arrival, holder, NULL) AS blocked_by",
    )
