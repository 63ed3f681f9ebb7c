"""Tests for key phrases and related papers, checked against brute-force implementations."""

import math
import random
from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import product
from statistics import mean

import pytest

from papertrends import schemas
from papertrends.operators import phrases, related, skew
from papertrends.queries import networks
from tests import awkward, by_hand
from tests.support import assert_same_rows, make_df, read_table, collect_tuples

MONDAY = date(2025, 1, 6)
STOP_WORDS = {word for _, word in awkward.STOP_WORDS}
WORDS = ["q" + "".join(letters) for letters in product("bcdfghjklmnprstvw", repeat=3)]


def make_papers_df(spark, titles):
    dates = [MONDAY + timedelta(days=i % 20) for i in range(len(titles))]
    rows = [("core", str(i), title, None, dates[i]) for i, title in enumerate(titles)]
    return make_df(spark, rows, schemas.PAPER_SCHEMA)


def reference_phrases(papers, min_papers, percent):
    weeks_by_phrase = defaultdict(list)
    for paper in papers:
        ngram_sizes = range(2, len(by_hand.tokens(paper.title)) + 1)
        for phrase in {
            ngram
            for n in ngram_sizes
            for ngram in by_hand.grams(paper.title, n, STOP_WORDS)
        }:
            weeks_by_phrase[phrase].append(by_hand.get_week_start(paper.published_date))
    frequent = {
        f" {phrase} ": sorted(w)
        for phrase, w in weeks_by_phrase.items()
        if len(w) >= min_papers
    }
    for phrase, weeks in frequent.items():
        superphrase_counts = (
            len(w) for longer, w in frequent.items() if phrase in longer != phrase
        )
        if not any(100 * count >= percent * len(weeks) for count in superphrase_counts):
            peak = Counter(weeks).most_common(1)[0]
            yield phrase.strip(), len(phrase.split()), len(weeks), weeks[0], weeks[
                -1
            ], *peak


@pytest.mark.parametrize(("min_papers", "percent"), [(5, 80), (2, 100)])
def test_phrases_match_reference_on_overlapping_and_periodic_titles(
    spark, stop_words, staging, monkeypatch, min_papers, percent
):
    monkeypatch.setattr(phrases, "_CHUNK_WORDS", 8)
    monkeypatch.setattr(
        skew, "BROADCAST_BYTES", 0 if min_papers == 2 else skew.BROADCAST_BYTES
    )
    rng = random.Random(min_papers)
    tokens = rng.choices(WORDS[:6], k=30) + WORDS[:2] * 9 + ["the"] + WORDS[:1] * 12
    offsets = rng.choices(range(0, 50, 6), k=120)
    papers = make_papers_df(
        spark, [" ".join(tokens[i : i + rng.randint(1, 40)]) for i in offsets]
    )
    actual = phrases.key_phrases(
        papers, stop_words, staging, min_papers, percent
    ).collect()
    assert max(row.n for row in actual) > 16
    assert_same_rows(actual, reference_phrases(papers.collect(), min_papers, percent))


def test_long_shared_title_yields_one_phrase_at_linear_cost(
    spark, stop_words, staging, monkeypatch
):
    original_occurrences = phrases._occurrences
    row_counts = []

    def spy_occurrences(*args):
        row_counts.append(original_occurrences(*args).count())
        return original_occurrences(*args)

    monkeypatch.setattr(phrases, "_occurrences", spy_occurrences)
    shared_phrase = " ".join(WORDS[:1_000])
    papers = make_papers_df(
        spark, [f"{word} {shared_phrase} {word}" for word in WORDS[-5:]]
    )
    actual = phrases.key_phrases(papers, stop_words, staging)
    assert collect_tuples(actual, "phrase", "n", "papers") == [
        (shared_phrase, 1_000, 5)
    ]
    assert len(row_counts) == 5 and sum(row_counts) < 5 * 5 * 1_000


def check_and_score_optimality(papers, stop_words, rows):
    """Validate each paper's neighbors and return the mean ratio of actual to optimal total similarity."""
    paper_terms = {
        (p["api_name"], p["api_id"]): set(by_hand.tokens(p["title"])) for p in papers
    }
    paper_terms = {
        key: terms - stop_words
        for key, terms in paper_terms.items()
        if terms - stop_words
    }
    postings = defaultdict(list)
    rows_by_paper = defaultdict(list)
    ratios = []
    for key, terms in paper_terms.items():
        for term in terms:
            postings[term].append(key)
    squared_idf = {
        term: math.log(1 + len(paper_terms) / len(keys)) ** 2
        for term, keys in postings.items()
    }
    norms = {
        key: math.sqrt(sum(map(squared_idf.get, terms)))
        for key, terms in paper_terms.items()
    }
    for row in sorted(rows):
        rows_by_paper[row[:2]].append(row)
    for key, terms in paper_terms.items():
        cosines = Counter()
        for term in terms:
            for other_key in postings[term]:
                cosines[other_key] += squared_idf[term] / norms[key] / norms[other_key]
        del cosines[key]
        neighbors, top_cosines = rows_by_paper.pop(key, []), [
            cosine for _, cosine in cosines.most_common(5)
        ]
        similarities = [row.similarity for row in neighbors]
        assert [row.rank for row in neighbors] == list(range(1, len(top_cosines) + 1))
        assert len({row[3:5] for row in neighbors}) == len(top_cosines) and all(
            similarities
        )
        assert similarities == sorted(similarities, reverse=True)
        assert all(math.isclose(row.similarity, cosines[row[3:5]]) for row in neighbors)
        ratios += [sum(similarities) / sum(top_cosines)] if top_cosines else []
    assert not rows_by_paper
    return mean(ratios or [1])


def test_related_papers_have_exact_cosines_and_are_near_optimal(spark, data_dir):
    stop_words = {entry["word"] for entry in read_table(data_dir, "stop_words")}
    rows = networks.related_papers(spark, data_dir).collect()
    assert (
        check_and_score_optimality(
            read_table(data_dir, "stored_papers"), stop_words, rows
        )
        >= 0.98
    )


def test_related_papers_handle_small_vocabulary_and_title_skew(
    spark, stop_words, staging, monkeypatch
):
    monkeypatch.setattr(skew, "MIN_ROWS_PER_SALT", 100)
    rng = random.Random(1)
    titles = [" ".join(rng.sample(WORDS[:25], rng.randint(1, 9))) for _ in range(800)]
    papers = make_papers_df(
        spark, [*titles, *["Editorial"] * 400, " ".join(WORDS), " ".join(WORDS[9:])]
    )
    rows = related.related_papers(papers, stop_words, 5, staging).collect()
    assert check_and_score_optimality(papers.collect(), STOP_WORDS, rows) >= 0.95


def test_related_papers_materialize_no_pairs_and_are_independent_of_block_size(
    spark, stop_words, staging, monkeypatch, pinned_rows
):
    rng = random.Random(2)
    titles = [" ".join(rng.sample(WORDS[:200], rng.randint(1, 9))) for _ in range(400)]
    papers = make_papers_df(spark, [*titles, *WORDS[200:300]])
    single_block_result = related.related_papers(
        papers, stop_words, 5, staging
    ).collect()
    assert max(pinned_rows) <= 500
    monkeypatch.setattr(related, "BLOCK_TERMS", 200)
    assert_same_rows(
        related.related_papers(papers, stop_words, 5, staging).collect(),
        single_block_result,
    )
