"""Tests for learned models, evaluated on held-out data. All names and titles are synthetic."""

import math
import random
from collections import Counter, defaultdict
from itertools import product

import pytest
from pyspark.sql import functions as F

from papertrends import schemas
from papertrends.operators import blocks, forecast, language, persons, topics
from papertrends.queries import loads, models
from papertrends.sources.tables import InputTables
from tests import by_hand
from tests.support import make_df, read_table, collect_tuples, write_tables


def share(flags):
    flags = list(flags)
    return sum(flags) / len(flags)


def count_intra_cluster_pairs(labels):
    return sum(math.comb(size, 2) for size in Counter(labels).values())


def test_cross_validation_is_accurate(spark, sample_dir):
    rows = models.language_cross_validation(spark, sample_dir).collect()
    labelled = read_table(sample_dir, "labelled_titles")
    valid_ids = [
        row["title_id"]
        for row in labelled
        if row["lang"] and by_hand.tokens(row["title"])
    ]
    assert sorted(row.title_id for row in rows) == sorted(valid_ids)
    assert all(row.correct == (row.lang == row.predicted_lang) for row in rows)
    assert share(row.correct for row in rows) >= 0.93
    assert (
        share((row.lang == "en") == (row.predicted_lang == "en") for row in rows)
        >= 0.95
    )


def test_cross_validation_does_not_leak_held_out_labels(spark, sample_dir, staging):
    labelled = InputTables(spark, sample_dir).labelled_titles
    relabelled = labelled.withColumn(
        "lang", F.expr("if(fold = 2 AND lang > '', 'xx', lang)")
    )
    before, after = (
        sorted(
            collect_tuples(predictions.where("fold = 2"), "title_id", "predicted_lang")
        )
        for predictions in (
            language.cross_validate(df, staging) for df in (labelled, relabelled)
        )
    )
    assert before == after


def test_cross_validation_with_single_fold_predicts_null(spark, staging):
    labelled = make_df(
        spark,
        [(1, "the cat", "en", 0), (2, "42", "en", 1)],
        schemas.LABELLED_TITLE_SCHEMA,
    )
    predictions = language.cross_validate(labelled, staging)
    assert collect_tuples(predictions, "title_id", "predicted_lang", "correct") == [
        (1, None, False)
    ]


def test_language_detector_agrees_with_confident_stop_word_scores(spark, sample_dir):
    reference = by_hand.ReferencePipeline(sample_dir)
    languages_by_title = defaultdict(set)
    titles = {
        work["seq"]: work["title"] for work in read_table(sample_dir, "staged_works")
    }
    rows = models.filter_english_learned(spark, sample_dir).collect()
    assert sorted(row.seq for row in rows) == sorted(titles)
    for row in rows:
        has_letters = bool(by_hand.tokens(titles[row.seq]))
        assert row.has_letters == has_letters == (row.detected_lang is not None)
        assert row.is_english == (row.detected_lang == "en")
        languages_by_title[titles[row.seq]].add(row.detected_lang)
    assert all(len(languages) == 1 for languages in languages_by_title.values())
    english_margins = {
        seq: reference.english_lead(title) for seq, title in titles.items()
    }
    assert (
        share(row.is_english for row in rows if english_margins[row.seq] >= 2) >= 0.95
    )
    assert (
        share(row.is_english for row in rows if english_margins[row.seq] <= -2) <= 0.05
    )


def test_load_with_learned_filter_agrees_with_confident_stop_word_scores(
    spark, sample_dir
):
    reference = by_hand.ReferencePipeline(sample_dir)
    works = read_table(sample_dir, "staged_works")
    english_margins = {
        work["seq"]: reference.english_lead(work["title"]) for work in works
    }
    rows = loads.load_with_learned_filter(spark, sample_dir).collect()
    assert sorted(row.seq for row in rows) == sorted(english_margins)
    assert (
        share(row.is_english for row in rows if english_margins[row.seq] >= 2) >= 0.95
    )
    assert (
        share(row.is_english for row in rows if english_margins[row.seq] <= -2) <= 0.05
    )
    assert share(row.is_english for row in rows if row.accepted) == 1


def test_features_are_extracted_once_per_distinct_token(spark, staging, monkeypatch):
    labelled = make_df(
        spark,
        [(1, "the cat", "en"), (2, "el gato", "es")],
        schemas.LABELLED_TITLE_SCHEMA,
    )
    profiles = language.train_profiles(labelled, staging)
    original_features = language._features
    token_counts = []

    def spy_features(tokens, keep):
        token_counts.append(tokens.count())
        return original_features(tokens, keep)

    monkeypatch.setattr(language, "_features", spy_features)
    titles = spark.range(500).withColumn("title", F.lit("the cat the hat"))
    assert (
        language.detect(titles, "id", profiles, staging).where("is_english").count()
        == 500
    )
    assert token_counts == [3]


def test_forecasts_cover_every_word_with_history(spark, data_dir):
    rows = read_table(data_dir, "stored_keywords")
    rows = [row for row in rows if row["week_percentage"] is not None]
    rows = [row for row in rows if math.isfinite(row["week_percentage"])]
    test_weeks = sorted({row["week_start_date"] for row in rows})[-4:]
    expected, last_share = [], {}
    for week, n, word, _, actual in sorted(tuple(row.values()) for row in rows):
        if week in test_weeks and word in last_share:
            expected.append((week, word, n, actual, last_share[word]))
        last_share[word] = actual
    result = models.keyword_share_forecast(spark, data_dir).collect()
    assert sorted(row[:5] for row in result) == sorted(expected)
    assert all(0 <= row.forecast < math.inf for row in result)


def test_forecasts_beat_naive_baseline_without_lookahead(spark, sample_dir):
    keywords = InputTables(spark, sample_dir).keywords
    rows = forecast.backtest(keywords, 4).collect()
    absolute_error = sum(abs(row.actual - row.forecast) for row in rows)
    assert absolute_error <= sum(abs(row.actual - row.previous) for row in rows)

    week = sorted({row.week_start_date for row in rows})[1]
    perturbed_share = F.expr(
        f"week_percentage * if(week_start_date >= DATE'{week}', 3, 1)"
    )
    perturbed_rows = forecast.backtest(
        keywords.withColumn("week_percentage", perturbed_share), 4
    ).collect()
    before, after = (
        {row.word: row.forecast for row in result if row.week_start_date == week}
        for result in (rows, perturbed_rows)
    )
    assert before == after


def test_every_paper_with_a_term_gets_one_labelled_topic(spark, data_dir):
    reference = by_hand.ReferencePipeline(data_dir)
    tokens = {
        (p["api_name"], p["api_id"]): tuple(by_hand.tokens(p["title"]))
        for p in reference.papers
    }
    terms = {word for title in tokens.values() for word in title} - reference.stop_words
    rows = models.title_topics(spark, data_dir).collect()
    assert sorted(row[:2] for row in rows) == sorted(
        k for k in tokens if terms & set(tokens[k])
    )
    assert len({(tokens[row[:2]], row.topic) for row in rows}) == len(
        {tokens[r[:2]] for r in rows}
    )
    labels = {(row.topic, row.topic_label) for row in rows}
    assert len(labels) == len(dict(labels))
    for topic, label in labels:
        assert 0 <= topic < 12
        assert 1 <= len(label.split()) == len(terms & set(label.split())) <= 5

    trends = models.topic_trends(spark, data_dir)
    weekly_totals = trends.groupBy("week_start_date").sum("papers", "percentage")
    paper_counts = Counter(row.week_start_date for row in rows if row.week_start_date)
    assert sorted(collect_tuples(weekly_totals)) == sorted(
        (*item, pytest.approx(100)) for item in paper_counts.items()
    )


def test_topics_correlate_with_journals_and_are_deterministic(spark, sample_dir):
    topic_by_paper, rerun_topic_by_paper = (
        {row[:2]: row.topic for row in models.title_topics(spark, sample_dir).collect()}
        for _ in range(2)
    )
    assert topic_by_paper == rerun_topic_by_paper
    assert max(Counter(topic_by_paper.values()).values()) <= len(topic_by_paper) / 2
    journal_papers = {
        (row["name"], (row["api_name"], row["api_id"]))
        for row in read_table(sample_dir, "stored_journals")
        if row["name"] not in (None, "NaN")
        and (row["api_name"], row["api_id"]) in topic_by_paper
    }
    matching_pairs = count_intra_cluster_pairs(
        (journal, topic_by_paper[paper]) for journal, paper in journal_papers
    )
    agreement_rate = matching_pairs / count_intra_cluster_pairs(
        journal for journal, _ in journal_papers
    )
    assert agreement_rate >= 2 * count_intra_cluster_pairs(
        topic_by_paper.values()
    ) / math.comb(len(topic_by_paper), 2)


def test_titles_with_only_rare_terms_get_their_subject_topic(
    spark, staging, stop_words
):
    rng, titles = random.Random(2), []
    suffixes = map("".join, product("bcdfghjklm", repeat=5))
    for subject in ["qx", "zy"] * 1_500:
        rare_terms = [subject + next(suffixes) for _ in range(4)]
        common_terms = [subject + suffix for suffix in rng.sample("aeiouwpr", 4)]
        titles += [" ".join(rare_terms + common_terms), " ".join(rare_terms)]
    papers = make_df(
        spark, [(t[:2], str(i), t) for i, t in enumerate(titles)], schemas.PAPER_SCHEMA
    )
    assignments = collect_tuples(
        topics.assign_topics(papers, stop_words, 2, staging), "api_name", "topic"
    )
    (first, first_count), (second, second_count) = Counter(assignments).most_common(2)
    assert len(set(" ".join(titles).split())) > 12_000
    assert first[0] != second[0] and first[1] != second[1]
    # Allow for the few titles where most terms have hash collisions with the other subject's terms.
    assert first_count + second_count >= 0.999 * len(titles)


def resolve(spark, staging, author_lists):
    """Map each (paper index, name) to its resolved person row, given one author list per paper."""
    mentions = [
        ("core", str(paper), name)
        for paper, authors in enumerate(author_lists)
        for name in authors
    ]
    resolved = persons.resolve_authors(
        make_df(spark, mentions, schemas.AUTHOR_SCHEMA),
        make_df(
            spark,
            [("core", str(paper)) for paper in range(len(author_lists))],
            schemas.PAPER_SCHEMA,
        ),
        make_df(spark, [], schemas.JOURNAL_SCHEMA),
        staging,
    )
    return {(int(row.api_id), row["name"]): row for row in resolved.collect()}


def test_resolution_merges_name_variants_and_separates_homonyms(spark, staging):
    resolved = resolve(
        spark,
        staging,
        [
            ["Lee, Jun", "de Vos, Ada", "Vale Data Consortium"],
            ["JUN  LEE ", "Ada de Vos", None, "NaN", "NA", ""],
            ["Lee, J.", "de Vos, A."],
            ["Jun Lee", "Orn, Bo", "Vale Data Consortium"],
            ["Lee, Jun", "Bo K. Orn"],
            ["Lee, Jae", "Ulm, Cy"],
            ["Lee, J.", "Cy Ulm"],
            ["Ada de Vos"],
        ],
    )
    mentions_by_person = defaultdict(set)
    for mention, row in resolved.items():
        mentions_by_person[row.person_id].add(mention)
    assert {frozenset(group) for group in mentions_by_person.values()} == {
        frozenset({(0, "Lee, Jun"), (1, "JUN  LEE "), (2, "Lee, J.")}),
        frozenset({(3, "Jun Lee"), (4, "Lee, Jun")}),
        frozenset({(5, "Lee, Jae"), (6, "Lee, J.")}),
        frozenset(
            {
                (0, "de Vos, Ada"),
                (1, "Ada de Vos"),
                (2, "de Vos, A."),
                (7, "Ada de Vos"),
            }
        ),
        frozenset({(3, "Orn, Bo"), (4, "Bo K. Orn")}),
        frozenset({(5, "Ulm, Cy"), (6, "Cy Ulm")}),
        frozenset({(0, "Vale Data Consortium"), (3, "Vale Data Consortium")}),
    }
    assert resolved[2, "Lee, J."][-2:] == ("Lee, Jun", 3)


def test_one_shared_coauthor_links_mentions_in_large_author_lists(spark, staging):
    names = (
        f"Q{''.join(letters)}, Ada" for letters in product("bcdfghjklmnp", repeat=3)
    )
    author_lists = [
        ["Lee, Jun", coauthor, *(next(names) for _ in range(size))]
        for coauthor, size in [("Orn, Bo", 498)] * 2 + [("Ulm, Cy", 1)] * 2
    ]
    resolved = resolve(spark, staging, author_lists)
    first, second, third, fourth = (
        resolved[paper, "Lee, Jun"].person_id for paper in range(4)
    )
    assert first == second != third == fourth


def test_resolution_precision_and_recall_on_synthetic_authors(spark, staging):
    rng = random.Random(3)
    surnames = [
        f"{initial}{suffix}"
        for initial in "BDFGHKLM"
        for suffix in ("ak", "elm", "isk", "orn")
    ]
    given_names = [
        f"{initial}{suffix}" for initial in "ACEJNRST" for suffix in ("da", "no", "ri")
    ]
    labs = [
        [(rng.choice(surnames), rng.choice(given_names)) for _ in range(6)]
        for _ in range(50)
    ]
    author_lists, ground_truth = [], {}
    for paper in range(800):
        lab = rng.randrange(len(labs))
        author_lists.append([])
        for last, first in rng.sample(labs[lab], rng.randint(2, 5)):
            name = rng.choice(
                [f"{last}, {first}", f"{first} {last}", f"{last}, {first[0]}."]
            )
            author_lists[-1].append(name)
            ground_truth[paper, name] = (lab, last, first)

    resolved = resolve(spark, staging, author_lists)
    true_positives = count_intra_cluster_pairs(
        (ground_truth[mention], row.person_id) for mention, row in resolved.items()
    )
    assert (
        true_positives
        / count_intra_cluster_pairs(row.person_id for row in resolved.values())
        >= 0.9
    )
    assert true_positives / count_intra_cluster_pairs(ground_truth.values()) >= 0.95


def test_large_author_lists_are_not_materialized_as_pairs(spark, staging, pinned_rows):
    rng = random.Random(5)
    names = [f"Q{''.join(letters)}, Ada" for letters in product("bcdfghjk", repeat=3)]
    resolved = resolve(spark, staging, [rng.sample(names, 250) for _ in range(12)])
    assert len(resolved) == 3_000
    assert max(pinned_rows) <= 3_000


def test_block_and_join_strategies_resolve_same_persons(spark, staging, monkeypatch):
    rng = random.Random(6)
    surnames = ["Lee"] * 20 + [
        "".join(letters) for letters in product("BDÉFG", "aeo", "klmnr")
    ]
    given_names = [
        "Jun",
        "JUN",
        "Jae",
        "Jö",
        "J.",
        "J.",
        "Ada",
        "A.",
        "Ümit",
        "Ü.",
        "Group",
    ]
    author_lists = [
        [f"{rng.choice(surnames)}, {rng.choice(given_names)}" for _ in range(size)]
        for size in [*rng.choices(range(1, 5), k=400), 40]
    ]
    author_lists += [
        [*authors, f"Ulm{i}, Cy", f"Orn{i}, B."]
        for i, authors in enumerate(author_lists[:90])
    ] * 2
    single_block_result = resolve(spark, staging, author_lists)
    monkeypatch.setattr(persons, "BLOCK_MENTIONS", 100)
    for team_size in 20, 0:
        monkeypatch.setattr(persons, "BLOCK_TEAM_SIZE", team_size)
        assert resolve(spark, staging, author_lists) == single_block_result


def test_only_large_coauthor_groups_are_shuffled_with_weights(
    spark, staging, monkeypatch
):
    rng, weight_rows = random.Random(7), []
    large_group = [f"Q{letter}, Ada" for letter in "bcdfghjklm"]
    ambiguous_names = [
        f"{surname}, {given}"
        for surname in ("Lee", "Orn")
        for given in ("Jun", "Jae", "J.")
    ]
    author_lists = [
        [*large_group, name] for name in ("Lee, Jae", "Lee, J.", "Orn, Jun", "Orn, J.")
    ]
    author_lists += [
        [rng.choice(ambiguous_names), f"Ulm{i % 9}, Cy", f"Vos{i % 9}, Bo"]
        for i in range(40)
    ]

    def spy_per_block(mentions, features, *args):
        weight_rows.extend(collect_tuples(features, "weights"))
        return blocks.per_block(mentions, features, *args)

    monkeypatch.setattr(persons, "per_block", spy_per_block)
    block_result = resolve(spark, staging, author_lists)
    assert [weight for (weights,) in weight_rows for weight in weights] == [
        len(large_group)
    ] * 4
    monkeypatch.setattr(persons, "BLOCK_TEAM_SIZE", 0)
    assert resolve(spark, staging, author_lists) == block_result


def test_person_leaderboard_counts_name_variants_once_per_paper(spark, tmp_path):
    published_date = by_hand.parse_date("2024-05-06")
    mentions = zip("11233", ["Orn, Ada", "ORN, ADA", "Ada Orn", "Orn, A.", "Bo Ulm"])
    tables = {
        "stored_papers": [
            ("core", api_id, None, None, published_date) for api_id in "123"
        ],
        "stored_authors": [("core", *mention) for mention in mentions],
    }
    leaderboard = models.top_persons_by_month(
        spark, write_tables(tmp_path, tables)
    ).orderBy("rank")
    assert collect_tuples(leaderboard, "person_name", "papers") == [
        ("Ada Orn", 3),
        ("Bo Ulm", 1),
    ]


@pytest.mark.parametrize(
    "query",
    [
        models.language_cross_validation,
        models.filter_english_learned,
        models.author_disambiguation,
    ],
)
def test_models_accept_empty_tables(spark, empty_dir, query):
    assert query(spark, empty_dir).isEmpty()
