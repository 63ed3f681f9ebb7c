import re
from collections import Counter, defaultdict

import pytest

from papertrends.llm import collocations, phrase_cycles
from papertrends.llm.phrase_cycles import CountingConfig
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    TextGenerator,
    force_large_input_paths,
    make_df_with_colliding_columns,
    lower,
)
from tests.support import assert_same_rows, make_df, collect_tuples

TEXT_SCHEMA = "lang string, text string"


def reference_ngram_counts(rows, max_words):
    counts = defaultdict(Counter)
    for lang, text in rows:
        for segment in re.split(r"[.,;:!?\x0A-\x0D]", lower(text)):
            words = re.findall(r"[^\x20\x09]+", segment)
            for n in range(1, max_words + 1):
                counts["und" if lang is None else lang].update(
                    zip(*(words[k:] for k in range(n)))
                )
    return counts


def reference_collocations(rows, config, per_language):
    for lang, counts in reference_ngram_counts(rows, config.max_words).items():
        total_words, scored = (
            sum(count for words, count in counts.items() if len(words) == 1),
            [],
        )
        frequent = {
            f" {' '.join(w)} ": w
            for w, count in counts.items()
            if count >= config.min_count
        }
        for phrase, words in frequent.items():
            phrase_count = counts[words]
            superphrase_counts = [
                counts[w]
                for longer, w in frequent.items()
                if phrase in longer != phrase
            ]
            if (
                len(words) > 1
                and 100 * max(superphrase_counts, default=0) < 80 * phrase_count
            ):
                split_counts = [
                    (counts[words[:k]], counts[words[k:]]) for k in range(1, len(words))
                ]
                weakest_split = min(
                    split_counts, key=lambda pair: 2_000_000 * phrase_count // sum(pair)
                )
                scored.append(
                    (
                        phrase[1:-1],
                        phrase_count,
                        *weakest_split,
                        total_words,
                        2_000_000 * phrase_count // sum(weakest_split),
                    )
                )
        scored.sort(key=lambda row: (-row[-1], -row[1], row[0].encode()))
        yield from (
            (lang, rank, *row) for rank, row in enumerate(scored[:per_language], 1)
        )


def generate_texts(count):
    generator = TextGenerator(1)
    parts = [
        *generator.words(6),
        *(generator.text(size) for size in (2, 3, 4, 5, 6)),
        "La la LA",
        "É é",
    ]
    parts += [".", "a,b", "\n", "x\x0by", "\t", " ", "😀 \uffff"]
    languages = generator.choices(["en", "en", "fr", None, "und", ""], k=count)
    return [(lang, " ".join(generator.choices(parts, k=30))) for lang in languages]


@pytest.mark.parametrize(
    ("counting", "words_per_cell"),
    [(CountingConfig(12), 1), (CountingConfig(8, 5, shards=2), 5_000)],
)
def test_collocations_match_reference_regardless_of_hash_collisions(
    spark, monkeypatch, counting, words_per_cell
):
    force_large_input_paths(monkeypatch)
    monkeypatch.setattr(phrase_cycles, "WORDS_PER_CELL", words_per_cell)
    monkeypatch.setattr(phrase_cycles, "WORDS_PER_BUCKET", 2_000)
    rows = generate_texts(300) + [("odd", text) for _, text in EDGE_CASE_DOCUMENTS] * 12
    documents_df = make_df_with_colliding_columns(
        spark, rows, "phrase", "keys", "salt", "n", schema=TEXT_SCHEMA
    )
    actual = collocations.mine_collocations(
        documents_df, counting, per_language=90
    ).collect()
    assert_same_rows(actual, reference_collocations(rows, counting, 90))
    assert {row.phrase.count(" ") + 1 for row in actual} == set(
        range(2, counting.max_words + 1)
    )


def test_ngram_lengths_share_scans_and_rare_words_are_pruned(
    spark, staging, monkeypatch
):
    monkeypatch.setattr(phrase_cycles, "WORDS_PER_CELL", 1)
    original_scan = phrase_cycles._scanned
    key_counts_per_scan = []

    def spy_scan(*args):
        key_counts_df = original_scan(*args).selectExpr("length", "length(keys) div 8")
        key_counts_per_scan.append(
            sum(
                (Counter(dict([row])) for row in collect_tuples(key_counts_df)),
                Counter(),
            )
        )
        return original_scan(*args)

    monkeypatch.setattr(phrase_cycles, "_scanned", spy_scan)
    generator = TextGenerator(2)
    rows = [("en", "a b c d. " * 40_000 + generator.text(1_000)) for _ in range(3)]
    texts_df = make_df(spark, rows, TEXT_SCHEMA).coalesce(1)
    result = phrase_cycles.find_frequent_phrases(
        texts_df, CountingConfig(shards=3), staging
    )
    assert list(map(sorted, key_counts_per_scan)) == [
        [1],
        [1, 2],
        [1, 2, 3],
        [2, 3, 4],
        [3, 4],
        [4],
    ]
    assert key_counts_per_scan[2] == {1: 1_004, 2: 3, 3: 2}
    assert collect_tuples(result.phrases, "count") == [(120_000,)] * 10
    assert collect_tuples(result.totals) == [("en", 483_000)]


def test_scores_are_exact_beyond_64_bits_and_ties_use_first_split(spark):
    large_count = 2**62
    counts = {
        "a": large_count + 1,
        "b": large_count + 5,
        "c": large_count,
        "a b": large_count,
        "b c": large_count,
        "a b c": large_count // 3,
    }
    counts_df = make_df(spark, counts.items(), "phrase string, count long").selectExpr(
        "*", "'en' lang"
    )
    ranked_df = collocations.rank_collocations(
        counts_df, per_language=9, fragment_percent=80
    )
    assert collect_tuples(ranked_df.orderBy("rank"), "phrase", "l", "score") == [
        ("a b", large_count + 1, 999_999),
        ("b c", large_count + 5, 999_999),
        ("a b c", large_count + 1, 333_333),
    ]


@pytest.mark.parametrize("rows", [[], [(None, None), ("en", ""), ("en", " .")]])
def test_input_without_words_returns_no_rows(spark, rows):
    assert (
        collocations.mine_collocations(make_df(spark, rows, TEXT_SCHEMA)).collect()
        == []
    )
