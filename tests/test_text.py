from datetime import date

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from papertrends import schemas
from papertrends.functions.measures import percentage
from papertrends.functions.text import normalized
from papertrends.operators import keywords, stop_word_effects
from papertrends.operators import stop_words as stop_words_module
from papertrends.operators.ngrams import extract_title_grams
from papertrends.operators.stop_words import StopWords
from papertrends.sources.tables import InputTables
from tests import awkward, by_hand
from tests.support import assert_same_rows, make_df, collect_tuples

TWO_TITLES = [
    "Title about something and something else",
    "Title about that and this and something",
]


def titles(spark, texts):
    return make_df(spark, [(text,) for text in texts], "title string")


def leaders(spark, texts, stop_words, n, k=100):
    top_grams = keywords.get_top_grams(
        titles(spark, texts), stop_words, [], k, [n]
    ).collect()
    return {row["word"]: row["count"] for row in top_grams}, {
        row["total"] for row in top_grams
    }


def test_normalization_keeps_only_letters_and_spaces(spark):
    expected = {
        "COVID-19: A 3D Self-Supervised Model's Café": "covid a d self supervised models café",
        "and/or  Bose–Einstein\twave\nfront": "andor boseeinsteinwavefront",
        "ΟΔΟΣ οδος": "οδοσ οδος",
        "İ": "i\N{COMBINING DOT ABOVE}",
        "nai\N{COMBINING DIAERESIS}ve no\N{NO-BREAK SPACE}break": "naive nobreak",
        " -- 42 ": "",
        None: None,
    }
    assert (
        dict(collect_tuples(titles(spark, expected), "title", normalized("title")))
        == expected
    )


def test_ngram_counts_and_totals(spark):
    stop_words = StopWords.from_lists(spark, {"en": ["and", "this", "that"]})
    unigrams = {"something": 3, "about": 2, "title": 2, "else": 1}
    bigrams = {"title about": 2, "about something": 1, "something else": 1}
    assert leaders(spark, TWO_TITLES, stop_words, 1) == (unigrams, {8})
    assert leaders(spark, TWO_TITLES, stop_words, 2) == (bigrams, {4})
    assert leaders(spark, TWO_TITLES, stop_words, 3) == (
        {"title about something": 1},
        {1},
    )


def test_bundled_stop_words_apply_regardless_of_title_language(spark):
    bundled = StopWords.bundled(spark, extra={"id": ["yang"]})
    assert leaders(spark, TWO_TITLES, bundled, 1) == (
        {"something": 3, "title": 2, "else": 1},
        {6},
    )
    assert leaders(spark, TWO_TITLES, bundled, 2) == ({"something else": 1}, {1})
    assert leaders(spark, ["Generative AI", "Yang Mills"], bundled, 2) == ({}, set())
    english_only = StopWords.bundled(spark, ["en"])
    assert leaders(spark, ["Generative AI"], english_only, 2) == (
        {"generative ai": 1},
        {1},
    )


def test_top_k_breaks_ties_alphabetically_and_preserves_total(spark, stop_words):
    assert leaders(spark, ["y", "x", "z"], stop_words, 1, k=2) == (
        {"x": 1, "y": 1},
        {3},
    )


def test_percentage_rounds_half_up_without_overflow(spark):
    counts = make_df(
        spark, [(1, 256), (1, 32_000), (10**15, 3 * 10**15)], "count long, total long"
    )
    assert collect_tuples(counts, percentage("count", "total")) == [
        (0.39063,),
        (0.00313,),
        (33.33333,),
    ]


def test_stop_word_vote_detects_english_titles(spark, stop_words):
    english = ["English Title 1", "English Title 2", "The war", "A 数据"]
    non_english = ["Titlo em Portugues", "the de la", "数据", "12345", "", None]
    classified = stop_words.vote(titles(spark, english + non_english))
    expected = dict.fromkeys(english, True) | dict.fromkeys(non_english, False)
    assert dict(collect_tuples(classified, "title", "is_english")) == expected


def test_published_between_is_inclusive(spark):
    rows = [{"published_date": date(2024, 1, day)} for day in (1, 2, 3, 4)]
    papers = make_df(spark, rows, schemas.PAPER_SCHEMA)
    assert (
        keywords.published_between(papers, "2024-01-02", date(2024, 1, 3)).count() == 2
    )


@settings(max_examples=15, deadline=None, database=None)
@given(st.lists(st.text("abA Σİé-'1\t\n𝑥数ß", max_size=30), min_size=10, max_size=40))
def test_ngrams_match_reference_implementation(spark, stop_words, texts):
    stop_word_set = {word for _, word in awkward.STOP_WORDS}
    expected = [
        (n, gram)
        for text in texts
        for n in (1, 2, 4)
        for gram in by_hand.grams(text, n, stop_word_set)
    ]
    grams = extract_title_grams(titles(spark, texts), stop_words, [], [1, 2, 4])
    assert_same_rows(grams.collect(), expected)


@pytest.mark.parametrize(
    "use",
    [
        lambda papers, stop_words: stop_words.vote(papers),
        keywords.keyword_rows,
        stop_word_effects.token_summary,
        lambda *args: stop_word_effects.count_stop_word_removals(*args).drop(
            "languages"
        ),
        lambda *args: stop_word_effects.top_grams_removed_by_foreign_lists(*args, k=30),
    ],
    ids=["vote", "keywords", "tokens", "impact", "lost"],
)
def test_results_match_when_stop_words_exceed_inline_limit(
    spark, awkward_dir, monkeypatch, use
):
    inputs = InputTables(spark, awkward_dir)
    expected = use(inputs.papers, inputs.stop_words).collect()
    monkeypatch.setattr(stop_words_module, "INLINE_ENTRIES", 3)
    assert_same_rows(use(inputs.papers, inputs.stop_words).collect(), expected)
