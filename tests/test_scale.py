"""Tests for data skew, large groups, long graph paths, and the query plans needed at scale."""

import random
import re
from collections import Counter, defaultdict
from datetime import date
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from papertrends import schemas, workspace
from papertrends.operators import admission, graph, leaderboards, pairs, ranking, skew
from papertrends.operators.keywords import keyword_rows
from papertrends.plans.charts import Charts
from papertrends.plans.keyword_upkeep import filter_papers_by_weeks
from papertrends.queries import (
    catalogue,
    keywords_sql,
    networks_sql,
    reports_sql,
    store_sql,
    streams_sql,
    works_sql,
)
from papertrends.queries.copies import copy_of_store
from papertrends.sources.tables import InputTables
from tests.stores import list_data_files
from tests.support import assert_same_rows, make_df, collect_tuples, run_sql, settings

NO_BROADCAST_SETTINGS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
NO_BROADCAST_OR_COALESCE_SETTINGS = {
    **NO_BROADCAST_SETTINGS,
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def get_final_plan(df):
    df.collect()
    adaptive_plan = df._jdf.queryExecution().executedPlan().toString()
    return adaptive_plan.split("\n+- == Initial Plan ==")[0]


@pytest.mark.parametrize(
    ("name", "statements"),
    [
        ("children_of_accepted", works_sql),
        ("cascade_delete_papers", store_sql),
        ("repair_legacy_rows", store_sql),
        ("keyword_cooccurrence", keywords_sql),
        ("keyword_top_authors", reports_sql),
        ("static_report", reports_sql),
        ("journal_keywords", reports_sql),
        ("publisher_output_rollup", reports_sql),
        ("stream_monthly_leaderboards", streams_sql),
        ("preprint_published_links", networks_sql),
        ("paper_identity_groups", networks_sql),
        ("journal_identity_groups", networks_sql),
        ("coauthor_pairs", networks_sql),
        ("coauthor_components", networks_sql),
        ("author_influence", networks_sql),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_large_input_code_paths_match_reference_sql(
    spark, awkward_dir, monkeypatch, name, statements
):
    monkeypatch.setattr(skew, "MIN_ROWS_PER_SALT", 2)
    monkeypatch.setattr(skew, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(admission, "BROADCAST_HASHES", 0)
    monkeypatch.setattr(pairs, "TILE_SIDE", 2)
    monkeypatch.setattr(graph, "FINISH_EDGES", 1)
    with settings(spark, NO_BROADCAST_SETTINGS):
        result = catalogue()[name](spark, awkward_dir).collect()
    assert_same_rows(result, run_sql(awkward_dir, getattr(statements, name.upper()))[1])


def test_salted_join_distributes_hot_key_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(skew, "MIN_ROWS_PER_SALT", 500)
    df = spark.range(90_000).selectExpr("id", "if(id % 3 = 0, -1, id) AS key")
    with settings(spark, NO_BROADCAST_OR_COALESCE_SETTINGS):
        joined = skew.salted_join(df, df.groupBy("key").count(), ["key"], ["id"])
        partition_sizes = Counter(collect_tuples(joined, F.spark_partition_id()))
    assert partition_sizes.total() == 90_000
    assert max(partition_sizes.values()) < 90_000 / 5


def test_min_per_key_distributes_hot_key_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(skew, "MIN_ROWS_PER_SALT", 500)
    df = spark.range(90_000).selectExpr(
        "id", "if(id % 3 = 0, 0, id - id % 3 + 1) AS key"
    )
    with settings(spark, NO_BROADCAST_OR_COALESCE_SETTINGS):
        with_min = skew.SaltedJoin(df, ["key"], ["id"]).with_least(
            df, "least", F.col("id")
        )
        partition_sizes = Counter(
            collect_tuples(with_min.where("least = key"), F.spark_partition_id())
        )
    assert partition_sizes.total() == 90_000
    assert max(partition_sizes.values()) < 90_000 / 5


@pytest.mark.parametrize(
    "hot_name", ["string(id)", "'copy'"], ids=["many names", "exact copies"]
)
def test_join_children_distributes_skewed_author_rows(spark, monkeypatch, hot_name):
    monkeypatch.setattr(skew, "MIN_ROWS_PER_SALT", 500)
    authors = spark.range(0, 90_000, 1, 60).selectExpr(
        "'core' AS api_name",
        "string(if(id % 3 = 0, 0, id)) AS api_id",
        f"if(id % 3 = 0, {hot_name}, 'other') AS name",
    )
    papers = spark.range(90_000).selectExpr(
        "'core' AS api_name", "string(id) AS api_id"
    )
    with settings(spark, NO_BROADCAST_OR_COALESCE_SETTINGS):
        partition_sizes = Counter(
            collect_tuples(skew.join_children(authors, papers), F.spark_partition_id())
        )
    assert partition_sizes.total() == 90_000
    assert max(partition_sizes.values()) < 90_000 / 4


def test_top_k_above_window_group_limit_threshold(spark):
    df = spark.range(9_000).selectExpr("id % 2 AS half", "id")
    top = ranking.top_k(df, ["half"], [F.desc("id")], 1_500)
    assert dict(collect_tuples(top, "id", "rank")) == {
        n: (9_001 - n) // 2 for n in range(6_000, 9_000)
    }
    assert top.count() == 3_000


def test_connected_components_converge_on_long_paths(spark, staging, monkeypatch):
    monkeypatch.setattr(graph, "FINISH_EDGES", 100)
    node_order = random.Random(1).sample(range(6_000), 6_000)
    links = [
        (node_order[i + offset], i)
        for i in range(6_000)
        if (i + 1) % 2_000
        for offset in (0, 1)
    ]
    nodes = make_df(spark, [(node,) for node in range(6_001)], "node int")
    memberships = make_df(spark, links, "node int, link int")
    nodes_by_component = defaultdict(set)
    for node, component in graph.with_components(
        nodes, memberships, ["link"], staging
    ).collect():
        nodes_by_component[component].add(node)
    paths = [set(node_order[start : start + 2_000]) for start in (0, 2_000, 4_000)]
    assert sorted(nodes_by_component.values(), key=min) == sorted(
        [*paths, {6_000}], key=min
    )


def test_paper_with_many_authors_avoids_pair_explosion(spark, staging):
    many_authors = spark.range(200_000).selectExpr("'core'", "'crowd'", "string(id)")
    few_authors = make_df(
        spark,
        [("core", "few", name) for name in ("1", "2", "3", "x")],
        schemas.AUTHOR_SCHEMA,
    )
    papers = make_df(spark, [("core", "crowd"), ("core", "few")], schemas.PAPER_SCHEMA)
    coauthor_pairs = pairs.find_repeated_coauthors(
        few_authors.union(many_authors), papers, staging
    )
    assert sorted(collect_tuples(coauthor_pairs, "name_a", "name_b")) == list(
        combinations("123", 2)
    )


def test_author_cohort_is_paired_once_across_papers(spark, staging, monkeypatch):
    original_tiled_pairs = pairs._tiled_pairs
    pair_counts = []

    def spy_tiled_pairs(members, group):
        pair_counts.append(original_tiled_pairs(members, group).count())
        return original_tiled_pairs(members, group)

    monkeypatch.setattr(pairs, "_tiled_pairs", spy_tiled_pairs)
    cohort_authors = spark.range(40 * 300).selectExpr(
        "'core'", "string(id % 40)", "string(id div 40)"
    )
    guest_author = make_df(
        spark, [("core", api_id, "guest") for api_id in "123"], schemas.AUTHOR_SCHEMA
    )
    papers = make_df(
        spark, [("core", str(api_id)) for api_id in range(40)], schemas.PAPER_SCHEMA
    )
    coauthor_pairs = pairs.find_repeated_coauthors(
        guest_author.union(cohort_authors), papers, staging
    )
    assert dict(coauthor_pairs.groupBy("papers").count().collect()) == {
        40: 300 * 299 // 2,
        3: 300,
    }
    assert pair_counts[0] <= 3


def test_coauthor_hot_key_detection_runs_only_at_cohort_level(
    inputs, staging, pinned_rows, hot_key_searches
):
    assert pairs.find_repeated_coauthors(inputs.authors, inputs.papers, staging).count()
    assert hot_key_searches == [["digest"], ["cohort"]]
    assert len(pinned_rows) == 6


@pytest.mark.parametrize("rows_per_salt", [2, skew.MIN_ROWS_PER_SALT])
def test_coauthor_pairs_handle_duplicate_and_missing_values(
    spark, staging, monkeypatch, rows_per_salt
):
    monkeypatch.setattr(skew, "MIN_ROWS_PER_SALT", rows_per_salt)
    day = date(2024, 1, 1)
    missing_names = [None, "", "NaN"]
    authors_by_paper = {
        "dated": ["a", "a", "b", *missing_names],
        "undated": ["a", "b", "c", *missing_names],
        "alone": ["a"] * 50,
        "nameless": ["c", *missing_names],
        "stored twice": ["x", "y"],
        "not stored": ["a", "b", "c"],
        None: ["a", "c"],
    }
    authors = [
        ("core", key, name) for key, names in authors_by_paper.items() for name in names
    ]
    keys = ["undated", "alone", "nameless", "stored twice", "stored twice", None]
    papers = [("core", "dated", None, None, day), *(("core", key) for key in keys)]
    coauthor_pairs = pairs.find_repeated_coauthors(
        make_df(spark, authors, schemas.AUTHOR_SCHEMA),
        make_df(spark, papers, schemas.PAPER_SCHEMA),
        staging,
    )
    assert_same_rows(
        coauthor_pairs.collect(), [("a", "b", 2, day, day), ("x", "y", 2, None, None)]
    )


def test_salted_join_from_precomputed_counts_distributes_hot_key(spark, monkeypatch):
    monkeypatch.setattr(skew, "MIN_ROWS_PER_SALT", 500)
    df = spark.range(90_000).selectExpr("id", "if(id % 3 = 0, -1, id) AS key")
    counts = df.groupBy("key").count()
    with settings(spark, NO_BROADCAST_OR_COALESCE_SETTINGS):
        joined = skew.SaltedJoin.from_counts(counts, ["key"], ["id"], "count").join(
            df, counts
        )
        partition_sizes = Counter(collect_tuples(joined, F.spark_partition_id()))
    assert partition_sizes.total() == 90_000
    assert max(partition_sizes.values()) < 90_000 / 5


def test_rows_per_salt_is_capped_for_large_tables():
    baseline_counts = dict.fromkeys(range(skew.KEY_BUCKETS), 15_000_000)
    salts = skew.salts_per_bucket({**baseline_counts, 7: 115_000_000, 8: 15_100_000})
    assert salts == {7: 100_000_000 // skew.MAX_ROWS_PER_SALT}


def test_monthly_leaderboard_skips_hot_key_detection_on_authors(
    spark, sample_dir, monkeypatch
):
    monkeypatch.setattr(skew, "SaltedJoin", None)
    plan = get_final_plan(
        Charts(InputTables(spark, sample_dir).stored()).top_authors("2024-04-15")
    )
    assert plan.count("FileScan") == 2 and "BroadcastHashJoin" in plan


def test_title_with_many_words_avoids_pair_explosion(spark, staging, stop_words):
    words = [
        "z" + "".join(letters)
        for letters in combinations("abcdefghijklmnopqrstuvwxyz", 5)
    ]
    papers = [
        ("core", api_id, " ".join(words), None, date(2024, 1, 1)) for api_id in "123"
    ]
    top = pairs.keyword_pairs(
        make_df(spark, papers, schemas.PAPER_SCHEMA), stop_words, 100, staging
    )
    expected = [(words[0], word, 3) for word in words[1:101]]
    assert collect_tuples(top.orderBy("rank"), "word_a", "word_b", "papers") == expected


def test_keyword_counting_tokenizes_once_and_limits_before_final_shuffle(
    spark, sample_dir
):
    inputs = InputTables(spark, sample_dir)
    plan = get_final_plan(keyword_rows(inputs.papers, inputs.stop_words))
    assert plan.count("regexp_replace") == 1
    assert plan.count("Exchange") == 2
    assert "row_number(), 201, Partial" in plan
    assert "ReadSchema: struct<title:string,published_date:date>" in plan


@pytest.mark.parametrize(
    ("name", "costly"),
    [
        ("scan_json_works", "from_json"),
        ("scan_atom_entries", "from_xml"),
        ("declared_vs_detected_language", "from_json"),
        ("filter_english_titles", "regexp_replace"),
        ("keyword_top_authors", "regexp_replace"),
        ("keyword_bursts", "regexp_replace"),
        ("all_time_keywords_uncut", "regexp_replace"),
    ],
)
def test_expensive_expressions_are_evaluated_once_in_the_jvm(
    spark, sample_dir, name, costly
):
    plan = get_final_plan(catalogue()[name](spark, sample_dir))
    assert plan.count(costly) == 1
    assert not any(node in plan for node in ("Python", "NestedLoop", "Cartesian"))


def corrupt_other_month_partitions(store, *months):
    """Corrupt all month partitions except the given ones, so reading any of them fails."""
    other_files = [
        f
        for f in list_data_files(store.location, "month_start=2")
        if f.parent.name not in months
    ]
    assert len(other_files) > 10
    for path in other_files:
        path.write_bytes(bytes(path.stat().st_size))


def test_week_filter_prunes_store_partitions(spark, sample_dir):
    inputs = InputTables(spark, sample_dir)
    week_start = date(2024, 4, 29)
    store = copy_of_store(inputs, "paper")
    corrupt_other_month_partitions(
        store, "month_start=2024-04-01", "month_start=2024-05-01"
    )
    actual, expected = (
        filter_papers_by_weeks(df, [week_start])
        for df in (store.read("paper"), inputs.papers)
    )
    assert_same_rows(collect_tuples(actual, *expected.columns), expected.collect())
    assert {row.month_start.month for row in actual.collect()} == {4, 5}


def test_monthly_leaderboard_prunes_store_partitions(spark, sample_dir):
    store = copy_of_store(InputTables(spark, sample_dir), "paper", "author")
    corrupt_other_month_partitions(store, "month_start=2024-04-01")
    assert len(Charts(store.views()).top_authors("2024-04-15").collect()) == 20


def test_workspace_paths_are_under_session_shared_folder(spark, shared_folder):
    assert workspace.generate_unique_path(spark, "any").startswith(str(shared_folder))


def test_shared_root_never_falls_back_to_local_folder_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(workspace, "SHARED_FOLDER_SETTING", "spark.unset.for.this.test")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    assert workspace.get_shared_root(spark).endswith(
        workspace.get_local_temp_dir().name
    )
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="all executors share"):
        workspace.get_shared_root(spark)


def test_rollup_partition_count_scales_with_author_rows(spark, sample_dir, monkeypatch):
    monkeypatch.setattr(leaderboards, "ROWS_PER_TASK", 200)
    num_partitions = InputTables(spark, sample_dir).authors.count() // 200
    num_partitions = max(num_partitions, spark.sparkContext.defaultParallelism)
    result = catalogue()["publisher_output_rollup"](spark, sample_dir)
    assert re.search(
        rf"hashpartitioning\(name#\d+, {num_partitions}\)", get_final_plan(result)
    )
    assert_same_rows(
        result.collect(), run_sql(sample_dir, reports_sql.PUBLISHER_OUTPUT_ROLLUP)[1]
    )
