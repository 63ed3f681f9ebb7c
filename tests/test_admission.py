import random

import pytest

from papertrends.operators import admission, skew
from tests import by_hand
from tests.support import make_df, collect_tuples

CLAIM_SCHEMA = "arrival long, api_name string, api_id string, title string"


def get_admission_outcomes(spark, staging, claims):
    claims_df = make_df(
        spark,
        [(arrival, "core", key, title) for arrival, key, title in claims],
        CLAIM_SCHEMA,
    )
    return admission.outcomes(staging.pin(claims_df), staging).orderBy("arrival")


def accepted(spark, staging, claims):
    return [
        row.arrival
        for row in get_admission_outcomes(spark, staging, claims)
        .where("accepted")
        .collect()
    ]


def chain(length):
    """Build claims that each conflict with the previous one, alternating between title and key."""
    return [(i, str((i + 1) // 2), str(i // 2)) for i in range(length)]


def ladder(length):
    """Build claims with three consecutive titles per key, so most conflict on both key and title."""
    return [(i, str(i // 3), str(i // 3 + i % 3)) for i in range(length)]


@pytest.fixture
def scans(monkeypatch):
    """Record the number of claims passed to each sequential scan."""
    original_scan = admission._scan_in_order
    scan_sizes = []

    def scan_spy(claims, lanes):
        scan_sizes.append(claims.count())
        return original_scan(claims, lanes)

    monkeypatch.setattr(admission, "_scan_in_order", scan_spy)
    return scan_sizes


@pytest.mark.parametrize("second", [("2", "A"), ("1", "B")])
def test_rejected_work_does_not_block_later_works(spark, staging, second):
    outcomes_df = get_admission_outcomes(
        spark, staging, [(1, "1", "A"), (2, *second), (3, "2", "B")]
    )
    assert collect_tuples(outcomes_df, "accepted", "blocked_by") == [
        (True, None),
        (False, 1),
        (True, None),
    ]


def test_empty_titles_conflict_but_null_titles_do_not(spark, staging):
    claims = [(1, "1", None), (2, "2", None), (3, None, ""), (4, "4", ""), (5, "5", "")]
    assert accepted(spark, staging, claims) == [1, 2, 4]


def test_resolves_long_conflict_chain(spark, staging):
    assert accepted(spark, staging, chain(30_000)) == list(range(0, 30_000, 2))


def test_resolves_chain_exceeding_per_task_scan_limit(spark, staging, monkeypatch):
    monkeypatch.setattr(admission, "SCAN_ROWS", 1_000)
    assert accepted(spark, staging, chain(3_500)) == list(range(0, 3_500, 2))


@pytest.mark.parametrize("bits", [6, 12])
def test_pass_count_is_logarithmic_in_chain_length(spark, staging, monkeypatch, bits):
    monkeypatch.setattr(admission, "SCAN_ROWS", 10)
    monkeypatch.setattr(admission, "_scan_in_order", None)
    double_pointers, passes = admission._doubled, []
    monkeypatch.setattr(
        admission, "_doubled", lambda links: passes.append(1) or double_pointers(links)
    )
    claims = chain(2**bits)
    claims += [(2**bits + arrival, key, title) for arrival, key, title in claims]
    assert accepted(spark, staging, claims) == by_hand.dedup_first_wins(claims)
    assert len(passes) <= bits


def comb(length):
    """Build a chain with branches at every node, including earlier rejected claims and mid-chain leaves."""
    claims = []
    for i, key, title in chain(length):
        claims += [(-2 * i - 2, f"a{i}", f"b{i}"), (-2 * i - 1, f"a{i}", title)]
        claims += [(2 * i, key, title), (2 * length + i, key, f"late {i}")]
    return claims + [
        (2 * i + 1, key, f"end {i}") for i, key, _ in chain(length)[999::1_000]
    ]


def tree(length):
    """Build long, randomly branching chains whose claims arrive in leaf-to-root order."""
    rng = random.Random(1)
    nodes = [("0", "0")]
    claims = []
    for i in range(1, length):
        key, title = rng.choice(nodes) if rng.random() < 0.02 else nodes[-1]
        nodes.append((str(i), title) if i % 2 else (key, str(i)))
        claims.append((-i, *nodes[-1]))
    return claims


@pytest.mark.parametrize("shape", [comb, tree])
def test_branching_chains_are_contracted_in_few_passes(
    spark, staging, monkeypatch, shape
):
    monkeypatch.setattr(admission, "SCAN_ROWS", 0)
    monkeypatch.setattr(admission, "_winners_by_slice", None)
    double_pointers = admission._doubled
    passes = []
    bits = 11
    monkeypatch.setattr(
        admission, "_doubled", lambda links: passes.append(1) or double_pointers(links)
    )
    claims = shape(2**bits)
    assert accepted(spark, staging, claims) == by_hand.dedup_first_wins(claims)
    assert len(passes) <= 3 * bits


@pytest.mark.parametrize("shape", [chain, ladder])
def test_independent_chains_are_scanned_in_parallel(
    spark, staging, monkeypatch, scans, shape
):
    monkeypatch.setattr(admission, "SCAN_ROWS", 1_000)
    claims = [
        (arrival * 300 + chain_id, f"{chain_id}/{key}", f"{chain_id}/{title}")
        for chain_id in range(300)
        for arrival, key, title in shape(100)
    ]
    assert accepted(spark, staging, claims) == by_hand.dedup_first_wins(claims)
    assert len(scans) <= 3


def test_branching_chain_is_scanned_once_in_slices(spark, staging, monkeypatch, scans):
    monkeypatch.setattr(admission, "SCAN_ROWS", 500)
    claims = ladder(3_000)
    # Late-arriving claims conflict with a key or title accepted many slices earlier.
    claims += [(3_000, "100", "late"), (3_001, "late", "200"), (3_002, "late", "late")]
    claims += [(3_003, "300", None)]
    assert accepted(spark, staging, claims) == by_hand.dedup_first_wins(claims)
    assert len(scans) == 6 and max(scans) <= 750 and sum(scans) <= len(claims)


@pytest.mark.parametrize("seed", [1, 2])
def test_resolves_dense_conflicts_with_hot_key_and_title(
    spark, staging, monkeypatch, seed
):
    monkeypatch.setattr(admission, "SCAN_ROWS", 20)
    monkeypatch.setattr(skew, "MIN_ROWS_PER_SALT", 50)
    rng = random.Random(seed)
    values = ["hot"] * 150 + [str(i) for i in range(300)]
    claims = [
        (arrival, rng.choice(values), rng.choice([*values, None]))
        for arrival in range(1_500)
    ]
    assert accepted(spark, staging, claims) == by_hand.dedup_first_wins(claims)


def test_accepted_works_are_materialized_after_join(spark, staging):
    works_df = make_df(
        spark, [(1, "core", "1", "A"), (2, "core", "2", "A")], CLAIM_SCHEMA
    )
    accepted_df = admission.admit_candidates(
        staging.pin(works_df), works_df.limit(0), staging
    ).accepted
    assert collect_tuples(accepted_df, "arrival") == [(1,)]
    assert (
        spark.read.parquet(*accepted_df.inputFiles()).collect() == accepted_df.collect()
    )
