"""Tests that compare approximate query results with exact counts."""

from collections import defaultdict

import pytest

from papertrends.queries import estimates
from tests import by_hand
from tests.support import read_table, write_tables


def is_within_tolerance(estimate, exact_count):
    return abs(estimate - exact_count) <= max(2, 0.05 * exact_count)


def exact_ngram_counts(data_dir):
    pipeline = by_hand.ReferencePipeline(data_dir)
    weeks = sorted(
        {by_hand.get_week_start(paper["published_date"]) for paper in pipeline.papers}
        - {None}
    )
    counts = {
        (week, n): pipeline.gram_counts(week, n) for week in weeks for n in (1, 2, 3)
    }
    return {key: ngrams for key, ngrams in counts.items() if ngrams}


@pytest.fixture(scope="module")
def crowded_week_dir(spark, tmp_path_factory):
    """Write one week of papers with far more distinct n-grams than a sketch can track."""

    def encode_as_word(number):
        return "".join(chr(ord("a") + int(digit)) for digit in str(number))

    published_date = by_hand.parse_date("2024-01-03")
    papers = [
        (
            "core",
            str(i),
            f"{encode_as_word(i)} x{encode_as_word(40_000 // (i + 1))} y{encode_as_word(i % 170)}",
            None,
            published_date,
        )
        for i in range(40_000)
    ]
    return write_tables(tmp_path_factory.mktemp("crowded"), {"stored_papers": papers})


def check_frequent_ngrams(spark, data_dir):
    exact_counts = exact_ngram_counts(data_dir)
    reported = defaultdict(set)
    totals = {key: ngrams.total() for key, ngrams in exact_counts.items()}
    result = estimates.approx_weekly_top_ngrams(spark, data_dir).collect()
    for *key, ngram, estimate, total in result:
        exact_count = exact_counts[tuple(key)][ngram]
        assert total == totals[tuple(key)]
        assert exact_count >= 0.001 * total >= abs(estimate - exact_count)
        reported[tuple(key)].add(ngram)
    for key, ngrams in exact_counts.items():
        assert {
            ngram for ngram in ngrams if 500 * ngrams[ngram] >= totals[key]
        } <= reported[key]


def test_frequent_ngrams(spark, data_dir):
    check_frequent_ngrams(spark, data_dir)


def test_frequent_ngrams_when_sketch_overflows(spark, crowded_week_dir):
    check_frequent_ngrams(spark, crowded_week_dir)


def test_vocabulary_growth(spark, data_dir):
    result = {
        row[:2]: row
        for row in estimates.approx_vocabulary_growth(spark, data_dir).collect()
    }
    exact_counts = exact_ngram_counts(data_dir)
    seen = defaultdict(set)
    assert result.keys() == exact_counts.keys()
    for (week, n), ngrams in exact_counts.items():
        seen[n].update(ngrams)
        assert result[week, n].occurrences == ngrams.total()
        assert is_within_tolerance(result[week, n].week_grams, len(ngrams))
        assert is_within_tolerance(result[week, n].grams_so_far, len(seen[n]))


def test_distinct_authors(spark, data_dir):
    papers = read_table(data_dir, "stored_papers")
    published_dates = {
        (paper["api_name"], paper["api_id"]): paper["published_date"]
        for paper in papers
    }
    names_by_period = defaultdict(list)
    for row in read_table(data_dir, "stored_authors"):
        published_date = published_dates.get((row["api_name"], row["api_id"]))
        if published_date and row["name"] not in (None, "NaN"):
            for period in (f"{published_date:%Y-%m}", f"{published_date:%Y}", "all"):
                names_by_period[period].append(row["name"])
    result = estimates.approx_distinct_authors(spark, data_dir).collect()
    assert sorted(row.period for row in result) == sorted(names_by_period)
    for period, author_rows, estimate in result:
        assert author_rows == len(names_by_period[period])
        assert is_within_tolerance(estimate, len(set(names_by_period[period])))


def test_arrival_lag_quantiles(spark, data_dir):
    lags_by_group = defaultdict(list)
    for work in read_table(data_dir, "staged_works"):
        if published_date := by_hand.parse_date(work["published"]):
            group_key = work["api_name"], work["publisher"] or "(unknown)"
            lags_by_group[group_key].append(
                (work["staged_at"].date() - published_date).days
            )
    result = estimates.approx_arrival_lag_quantiles(spark, data_dir).collect()
    assert sorted(row[:2] for row in result) == sorted(lags_by_group)
    for source, publisher, work_count, *quantiles, max_lag in result:
        lags = lags_by_group[source, publisher]
        assert (work_count, max_lag, quantiles) == (
            len(lags),
            max(lags),
            sorted(quantiles),
        )
        for probability, estimate in zip((0.5, 0.9, 0.99), quantiles):
            assert estimate in lags
            assert (
                sum(lag <= estimate for lag in lags)
                >= (probability - 0.005) * work_count
            )
            assert (
                sum(lag < estimate for lag in lags)
                <= (probability + 0.005) * work_count
            )
