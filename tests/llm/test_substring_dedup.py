from collections import defaultdict
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from papertrends.llm import chaining, first_holders, queries, seeding, substring_dedup
from papertrends.llm.batches import per_group
from papertrends.llm.chaining import Match
from papertrends.llm.substring_dedup import MatchConfig
from papertrends.workspace import Staging
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_DOCUMENTS,
    TextGenerator,
    force_large_input_paths,
    assert_extra_columns_preserved,
    make_df_with_colliding_columns,
    words_of,
    write_corpus,
)
from tests.support import assert_same_rows, make_df

MATCHES = st.builds(Match, st.integers(0, 300), st.integers(0, 300), st.integers(1, 20))
SEQUENCES = st.lists(st.integers(0, 2), max_size=12)


def levenshtein(left, right):
    row = list(range(len(right) + 1))
    for i, left_item in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_item in enumerate(right):
            row.append(
                min(
                    row[-1] + 1,
                    prev_row[j + 1] + 1,
                    prev_row[j] + (left_item != right_item),
                )
            )
    return row[-1]


@given(st.lists(MATCHES, max_size=25).map(sorted))
def test_tree_based_chaining_matches_quadratic_search(matches):
    best_scores = []
    for match in matches:
        gains = [
            score
            - chaining.GAP_COST * (sum(match[:2]) - earlier.end - earlier.source_end)
            for earlier, score in zip(matches, best_scores)
            if earlier.end <= match.start and earlier.source_end <= match.source_start
        ]
        best_scores.append(match.length + max([0, *gains]))
    assert all(
        abs(a - b) < 1e-9
        for (a, _), b in zip(chaining.score_chains(matches), best_scores)
    )
    assert (
        sorted(match for chain in chaining.build_chains(matches) for match in chain)
        == matches
    )


@given(SEQUENCES, SEQUENCES)
def test_wavefront_edit_distance_matches_levenshtein(left, right):
    distance = levenshtein(left, right)
    assert chaining.edit_distance(left, right, 5) == (
        distance if distance <= 5 else None
    )


def test_finds_word_offsets_of_exact_and_near_duplicate_passages(spark, tmp_path):
    generator = TextGenerator(1)
    passage = generator.words(120)
    book = generator.words(30_000)
    edited = [*passage[:25], "swapped", *passage[26:60], "put", "in", *passage[60:]]
    del edited[92]
    texts = {
        1: [*generator.words(7), *passage, *generator.words(30)],
        2: [*generator.words(40), *map(str.upper, passage)],
        3: [*edited, *generator.words(9)],
        4: [*generator.words(3), *passage[10:60], *generator.words(3)],
        5: [*generator.words(3), *passage[10:59], *generator.words(3)],
        6: generator.words(80) * 3,
        7: book,
        8: [*book[20_000:], *book[:20_000]],
    }
    documents = [(doc_id, "\n".join(words)) for doc_id, words in texts.items()]
    documents += [documents[1], (None, documents[0][1]), *EDGE_CASE_DOCUMENTS]
    passages_df = queries.repeated_passages(
        spark, write_corpus(tmp_path, documents=documents)
    )
    assert sorted(passages_df.collect()) == [
        (2, 1, 40, 160, 7, 127, 0),
        (3, 1, 0, 121, 7, 127, 4),
        (4, 1, 3, 53, 17, 67, 0),
        (8, 7, 0, 10_000, 20_000, 30_000, 0),
        (8, 7, 10_000, 30_000, 0, 20_000, 0),
    ]


def test_finds_all_exact_duplicates_among_frequent_phrases(spark, monkeypatch):
    force_large_input_paths(monkeypatch)
    generator, min_words = TextGenerator(2), 20
    phrases = [generator.text(generator.randint(3, 14)) for _ in range(9)] + [
        "la " * 13,
        "fa so " * 6,
    ]
    texts = [
        " ".join(generator.choices([*phrases, generator.text(2)], k=10))
        for _ in range(120)
    ]
    words = list(map(words_of, texts))
    config = MatchConfig(min_words=min_words, seed_words=4)
    covered = defaultdict(set)
    documents = make_df_with_colliding_columns(spark, enumerate(texts))
    for row in substring_dedup.find_repeated_passages(documents, config).collect():
        passage = words[row.doc_id][row.start : row.end]
        source = words[row.source_id][row.source_start : row.source_end]
        assert row.source_id < row.doc_id and len(passage) >= min_words
        assert levenshtein(passage, source) <= row.edits <= len(passage) / 5
        covered[row.doc_id].update(range(row.start, row.end))

    first_doc_by_ngram, num_repeats = {}, 0
    for doc_id, doc_words in enumerate(words):
        for start in range(len(doc_words) - min_words + 1):
            if (
                first_doc_by_ngram.setdefault(
                    tuple(doc_words[start : start + min_words]), doc_id
                )
                < doc_id
            ):
                assert covered[doc_id] >= set(range(start, start + min_words))
                num_repeats += 1
    assert num_repeats > 1_000


def found_in(spark, texts):
    documents = make_df(
        spark,
        [(doc_id, " ".join(words)) for doc_id, words in enumerate(texts)],
        DOCUMENT_SCHEMA,
    )
    return sorted(substring_dedup.find_repeated_passages(documents).collect())


def test_finds_short_passages_down_to_minimum_similarity(spark, monkeypatch):
    monkeypatch.setattr(seeding, "BLOCK_WORDS", 5_000)
    monkeypatch.setattr(seeding, "BUCKET_WORDS", 9_000)
    generator = TextGenerator(4)
    texts = []
    lengths = {}
    for length, edit_interval in product((50, 60, 75, 100), (5, 6, 10, 12, 20)):
        random_positions = (
            generator.sample(range(1, length - 1), length // edit_interval)
            for _ in range(10)
        )
        for edit_positions in range(2, length - 1, edit_interval), *random_positions:
            passage = generator.words(length)
            edited = [
                generator.text(1) if i in edit_positions else word
                for i, word in enumerate(passage)
            ]
            texts += [
                [*generator.words(9), *words, *generator.words(9)]
                for words in (passage, edited)
            ]
            lengths[len(texts) - 1] = length
    rows = found_in(spark, texts)
    assert [row[:2] for row in rows] == [(doc_id, doc_id - 1) for doc_id in lengths]
    for doc_id, source_id, start, end, source_start, source_end, edits in rows:
        distance = levenshtein(
            texts[doc_id][start:end], texts[source_id][source_start:source_end]
        )
        assert distance <= edits <= (end - start) / 5
        assert end - start >= max(50, 0.8 * lengths[doc_id])


def test_finds_near_duplicate_when_its_fragments_appear_earlier(spark):
    generator = TextGenerator(5)
    texts = []
    expected = []
    for num_inserted in 1, 0, 2:
        passage = generator.words(80)
        edited = [*passage[:40], *generator.words(num_inserted), *passage[41:]]
        texts += [passage[:45], passage[35:], passage, edited]
        expected.append(
            (
                len(texts) - 1,
                len(texts) - 2,
                0,
                len(edited),
                0,
                80,
                max(num_inserted, 1),
            )
        )
    assert found_in(spark, texts) == expected


def test_finds_near_duplicate_when_all_seeds_appear_in_earlier_quotes(spark):
    generator = TextGenerator(8)
    passage = generator.words(60)
    edited = [
        generator.text(1) if i in range(30, 59, 4) else word
        for i, word in enumerate(passage)
    ]
    quotes = [[*passage[:30], *generator.words(20)] for _ in range(3)]
    assert found_in(spark, [*quotes[:2], passage, quotes[2], edited]) == [
        (4, 2, 0, 60, 0, 60, 8)
    ]


def test_recall_among_common_words_and_earlier_partial_quotes(spark):
    generator, texts, expected_pairs = TextGenerator(9), [], []
    vocabulary = generator.words(2_000)
    zipf_weights = [1 / rank**1.2 for rank in range(1, 2_001)]

    def sample_words(count):
        return generator.choices(vocabulary, zipf_weights, k=count)

    while len(expected_pairs) < 300:
        passage = sample_words(generator.randint(55, 100))
        edited = list(passage)
        for i in sorted(
            generator.sample(range(30, len(edited) - 1), len(edited) // 6), reverse=True
        ):
            edited[i : i + 1] = generator.choice(
                [[], sample_words(1), sample_words(1), [*sample_words(1), edited[i]]]
            )
        if len(edited) >= 50 and 5 * levenshtein(edited, passage) <= len(edited):
            quotes = [
                passage[i : i + generator.randint(25, 40)]
                for i in (0, generator.randrange(40))
            ]
            texts += [
                [*sample_words(30), *words, *sample_words(30)]
                for words in (*quotes, passage, edited)
            ]
            expected_pairs.append((len(texts) - 1, len(texts) - 2))
    recall = len(
        {row[:2] for row in found_in(spark, texts)} & set(expected_pairs)
    ) / len(expected_pairs)
    assert recall >= 0.95


def test_finds_near_duplicates_composed_of_frequent_lines(spark):
    generator = TextGenerator(6)
    lines = [generator.words(12) for _ in range(20)]
    texts = [sum(generator.sample(lines, 7), []) for _ in range(200)]
    edited_texts = [
        [*text[:25], "one", *text[26:55], *text[56:]] for text in texts[-20:]
    ]
    covered = defaultdict(set)
    for row in found_in(spark, texts + edited_texts):
        covered[row.doc_id].update(range(row.start, row.end))
    assert [len(covered[doc_id]) for doc_id in range(200, 220)] == [83] * 20


def test_alignment_extends_far_beyond_seeds(spark, monkeypatch):
    def filter_repeated_grams(*args):
        return seeding.repeated_grams(*args).where("start BETWEEN 700 AND 720")

    monkeypatch.setattr(substring_dedup, "repeated_grams", filter_repeated_grams)
    generator = TextGenerator(7)
    passage = generator.words(1_500)
    edited = [
        generator.text(1) if i % 10 == 5 else word for i, word in enumerate(passage)
    ]
    edited[690:720] = passage[690:720]
    texts = [
        [*generator.words(10), *words, *generator.words(10)]
        for words in (passage, edited)
    ]
    assert found_in(spark, texts) == [(1, 0, 10, 1_510, 10, 1_510, 147)]


def test_removes_later_occurrences(spark):
    passage = TextGenerator(3).text(60)
    overlapping_docs = [
        (1, f"first {passage} end"),
        (2, f" 😀 again\n{passage}\n\nlast"),
        (2, passage),
    ]
    documents = make_df_with_colliding_columns(
        spark, overlapping_docs + EDGE_CASE_DOCUMENTS, "checksum", "cuts"
    )
    rows = substring_dedup.remove_repeated_passages(documents).collect()
    assert_extra_columns_preserved(rows)
    expected = [
        overlapping_docs[0],
        (2, " 😀 again\nlast"),
        (2, ""),
        *EDGE_CASE_DOCUMENTS,
    ]
    assert_same_rows([row[:2] for row in rows], expected)


def test_empty_input_returns_no_rows(spark):
    assert (
        substring_dedup.find_repeated_passages(
            make_df(spark, [], DOCUMENT_SCHEMA)
        ).collect()
        == []
    )


def test_long_exact_match_is_not_compared_word_by_word():
    class ReadCountingList(list):
        reads = 0

        def __getitem__(self, index):
            self.reads += 1
            return super().__getitem__(index)

    words = ReadCountingList(range(8_000))
    source = [*range(5_001), -1, *range(5_001, 8_000)]
    steps = chaining._extend_alignment(words, source, 10)
    assert steps == [(Match(0, 0, 5_001), 0), (Match(5_001, 5_002, 2_999), 1)]
    assert words.reads < 800


@settings(deadline=None)
@given(st.randoms(use_true_random=True), st.integers(2, 30), st.integers(0, 10))
def test_batched_alignment_matches_per_pair_alignment(rng, vocab_size, stop_threshold):
    pairs = []
    for _ in range(40):
        words = rng.choices(range(vocab_size), k=rng.randrange(80))
        source = list(words)
        for i in rng.choices(range(80), k=rng.randrange(30)):
            source[i : i + rng.randrange(2)] = rng.choices(
                range(30), k=rng.randrange(2)
            )
        pairs.append((words, source))
    arrays = [tuple(np.array(text, seeding.CODE) for text in pair) for pair in pairs]
    expected = [chaining._extend_alignment(*pair, stop_threshold) for pair in pairs]
    assert chaining._extend_alignments(arrays, stop_threshold) == expected


def test_matches_seeds_to_first_occurrence_across_blocks_and_passes(
    spark, staging, monkeypatch
):
    monkeypatch.setattr(first_holders, "BUCKET_SEEDS", 200)
    generator = TextGenerator(10)
    first_occurrences = {}
    doc_keys = product(
        [-(2**63), -1, 0, *range(5, 30), 2**63 - 1], [-(2**31), 7, 2**31 - 1]
    )
    positions = [
        (*doc_key, start) for doc_key in doc_keys for start in (*range(15), 2**31 - 1)
    ]
    seeds = [
        (*position, generator.choice([-(2**63), generator.randrange(500)]))
        for position in positions
    ]
    matched = [
        (*row[:3], *first_occurrences.setdefault(row[3], row[:3]))
        for row in sorted(seeds)
    ]

    def decode_anchors(messages):
        return zip(
            *(column.tolist() for column in first_holders.anchors(messages).values())
        )

    seeds_df = make_df(spark, seeds, "doc_id long, checksum int, start int, seed long")
    seeds_df = seeds_df.repartition(5, "doc_id", "checksum").sortWithinPartitions(
        "checksum", "doc_id"
    )
    messages_df = first_holders.exchange(
        seeds_df, substring_dedup._seeds_from_table, len(seeds), 3, staging
    )
    anchors_df = per_group(
        messages_df,
        ["block"],
        decode_anchors,
        "a long, b int, c int, d long, e int, f int",
    )
    assert_same_rows(
        anchors_df.collect(), [row for row in matched if row[:3] != row[3:]]
    )


def test_common_passage_is_not_materialized_as_one_row_per_seed(
    spark, pinned_rows, monkeypatch
):
    monkeypatch.setattr(substring_dedup, "SMALL_CORPUS_WORDS", 0, raising=False)
    passages = found_in(spark, [TextGenerator(11).words(400)] * 50)
    assert passages == [(doc_id, 0, 0, 400, 0, 400, 0) for doc_id in range(1, 50)]
    assert max(pinned_rows) <= 100


@pytest.fixture
def exchanged(monkeypatch):
    """Record the upper bound on the seed count passed to each subsequent exchange."""
    seed_counts = []
    original_exchange = first_holders.exchange

    def exchange_spy(df, read_seeds, max_seeds, *args):
        seed_counts.append(max_seeds)
        return original_exchange(df, read_seeds, max_seeds, *args)

    monkeypatch.setattr(first_holders, "exchange", exchange_spy)
    return seed_counts


def test_common_phrase_stores_one_excerpt_per_match_and_adds_no_seeds(
    spark, exchanged, monkeypatch
):
    stored_bytes, original_pin = [], Staging.pin

    def pin_spy(*args):
        pinned_df = original_pin(*args)
        for column in {"codes", "source_codes"}.intersection(pinned_df.columns):
            stored_bytes.append(pinned_df.agg(F.sum(F.length(column))).first()[0] or 0)
        return pinned_df

    monkeypatch.setattr(Staging, "pin", pin_spy)
    generator = TextGenerator(12)
    phrase = generator.words(8)
    texts = [[*generator.words(60), *phrase, *generator.words(60)] for _ in range(40)]
    assert found_in(spark, texts) == []
    assert sum(stored_bytes) == (40 * 128 + 39 * 108) * seeding.CODE.itemsize
    assert not any(exchanged[1:])


def test_ngrams_repeated_only_once_are_not_paired(spark, exchanged):
    generator = TextGenerator(13)
    phrases = [generator.words(4) for _ in range(10)]
    assert found_in(spark, [*phrases, sum(phrases, [])]) == []
    assert not any(exchanged[1:])


def test_documents_sharing_a_hot_source_are_matched_to_each_other(
    spark, exchanged, monkeypatch
):
    monkeypatch.setattr(substring_dedup, "CROWD_WORDS", 100)
    monkeypatch.setattr(substring_dedup, "SMALL_CORPUS_WORDS", 0)
    monkeypatch.setattr(substring_dedup, "FEW_REQUESTS", 0)
    monkeypatch.setattr(first_holders, "BUCKET_SEEDS", 50)
    generator = TextGenerator(14)
    texts = []
    expected = []
    edit_positions = range(30, 59, 4)
    for num_quotes in 1, 8:
        passage = generator.words(60)
        texts += [[*passage[:30], *generator.words(20)] for _ in range(num_quotes)]
        texts += passage, [
            generator.text(1) if i in edit_positions else w
            for i, w in enumerate(passage)
        ]
        expected.append((len(texts) - 1, len(texts) - 2, 0, 60, 0, 60, 8))
    assert found_in(spark, texts) == expected
    assert exchanged[-1] == 7 * 21 + 2 * 26


@given(st.lists(st.integers(0, 40) | st.integers(0, 2**64 - 1)))
def test_dense_rank_uses_all_hash_bits(hashes):
    ranks = seeding.dense_rank_hashes(np.array(hashes, np.uint64))
    assert ranks.tolist() == [sorted(set(hashes)).index(value) for value in hashes]
