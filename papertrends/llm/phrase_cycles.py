"""Finds all frequent phrases by dynamic itemset counting.

See Brin, Motwani, Ullman and Tsur, "Dynamic itemset counting and implication rules for market
basket data" (SIGMOD 1997). The corpus is partitioned into shards, which are scanned round-robin.
Single words are counted from the first step. A longer phrase becomes a candidate as soon as both
of its subphrases that are one word shorter reach the threshold, so all lengths share the same
scans. Each phrase is counted for exactly one full cycle, after which its count is exact.

Tasks look up frequent phrases in a broadcast hash table of at most `MAX_CELLS` one-byte cells. Each
cell stores the earliest step at which a phrase hashing to it is known to be frequent. A collision
can only start counting a phrase too early, which adds work but does not affect the counts. The
counters are distributed across executors.
"""

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from papertrends.llm.batches import (
    Group,
    Ragged,
    map_batches,
    per_group,
    releasing_shuffles,
)
from papertrends.llm.words import GOLDEN_RATIO, mix64
from papertrends.workspace import Staging

MAX_CELLS = 1 << 27
WORDS_PER_CELL = 16
WORDS_PER_BUCKET = 500_000
KEYS_PER_TASK = 4_000_000

_NEVER = 255
_BLANK, _BREAK = 1, 2
_KIND_OF_BYTE = np.zeros(256, np.uint8)
_KIND_OF_BYTE[list(b" \t")] = _BLANK
_KIND_OF_BYTE[list(b".,;:!?\n\x0b\x0c\r")] = _BREAK

# A cohort groups the packed counters that share a hash range, phrase length and start step.
_COHORT = ("bucket", "length", "since")
_COUNTERS = "bucket long, length long, since long, keys binary, counts binary"


@dataclass(frozen=True)
class CountingConfig:
    """Phrase frequency and length limits, and the number of `shards` to partition the corpus into.

    More shards let counting of longer phrases start earlier, at the cost of more, smaller steps.
    """

    min_count: int = 30
    max_words: int = 4
    shards: int = 3

    def __post_init__(self):
        if min(self.min_count, self.max_words, self.shards) < 1:
            raise ValueError("All numbers of a counting must be positive.")
        if self.max_words * self.shards >= _NEVER:
            raise ValueError(f"max_words times shards must stay under {_NEVER}.")


class _WordBatch(NamedTuple):
    """A tokenised batch: each word's language-salted hash key and its index into `vocabulary`.

    Each text segment starts with the sentinel key 0, which no phrase may contain.
    """

    keys: Ragged
    codes: np.ndarray
    vocabulary: pa.Array


def _words(batch: pa.RecordBatch) -> _WordBatch:
    texts = Ragged.of_bytes(pc.ascii_lower(batch["text"]))
    text_bytes = np.insert(texts.values, texts.offsets, ord("."))
    byte_kinds = _KIND_OF_BYTE[text_bytes]
    is_word_byte = byte_kinds == 0
    starts, ends = (
        np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]).reshape(-1, 2).T + 1
    )
    words = Ragged(text_bytes[is_word_byte], np.append(0, np.cumsum(ends - starts)))
    encoded = words.to_binary().dictionary_encode()
    codes = encoded.indices.to_numpy()
    vocabulary = encoded.dictionary.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )

    row_offsets = np.searchsorted(starts, texts.offsets + np.arange(len(texts.offsets)))
    keys = hashes[codes] + np.repeat(
        batch["salt"].to_numpy().view(np.uint64), np.diff(row_offsets)
    )
    after_breaks = np.searchsorted(starts, np.flatnonzero(byte_kinds == _BREAK))
    segment_starts = after_breaks[np.diff(after_breaks, append=len(starts)) > 0]
    keys = Ragged(
        np.insert(keys, segment_starts, 0),
        row_offsets + np.searchsorted(segment_starts, row_offsets),
    )
    return _WordBatch(keys, np.insert(codes, segment_starts, 0), encoded.dictionary)


def _range_partition_ids(keys: np.ndarray, count: int) -> np.ndarray:
    """Return each key's partition id among `count` equal-width hash ranges."""
    return ((keys >> 32) * np.uint64(count) >> 32).view(np.int64)


class _PhraseOccurrences(NamedTuple):
    """Occurrences of phrases of one length; `since` is the step at which each count starts."""

    length: int
    places: np.ndarray
    keys: np.ndarray
    since: np.ndarray


def _iter_active_phrases(
    words: np.ndarray, cells: np.ndarray, step: int, max_words: int
) -> Iterator[_PhraseOccurrences]:
    """For each length, yield the occurrences of phrases whose counting has started by `step`."""
    positions = np.flatnonzero(words)
    keys = words[positions]
    start_steps = np.zeros(len(positions), np.uint8)
    yield _PhraseOccurrences(1, positions, keys, start_steps)
    for length in range(2, max_words + 1):
        frequent_since = np.maximum(
            start_steps, cells[_range_partition_ids(keys, len(cells))]
        )
        start_steps = np.maximum(frequent_since[:-1], frequent_since[1:])
        candidate_indices = np.flatnonzero(
            (start_steps <= step) & (np.diff(positions) == 1)
        )
        positions = positions[candidate_indices]
        start_steps = start_steps[candidate_indices]
        keys = mix64(
            keys[candidate_indices] * GOLDEN_RATIO + words[positions + length - 1]
        )
        yield _PhraseOccurrences(length, positions, keys, start_steps)


def _flush_counts(
    key_buffer: dict[tuple[int, int], list], buckets: int
) -> Iterator[pa.RecordBatch]:
    """Aggregate and clear the buffered keys, so even a hot key emits only one counter per flush."""
    while key_buffer:
        (length, start_step), chunks = key_buffer.popitem()
        keys, counts = np.unique(np.concatenate(chunks), return_counts=True)
        bucket_ids = _range_partition_ids(keys, buckets)
        offsets = np.flatnonzero(np.diff(bucket_ids, prepend=-1, append=buckets))
        used_buckets = bucket_ids[offsets[:-1]]
        cohort_columns = (
            used_buckets,
            np.full_like(used_buckets, length),
            np.full_like(used_buckets, start_step),
        )
        packed = (Ragged(values, offsets).to_binary() for values in (keys, counts))
        yield pa.record_batch(
            [*cohort_columns, *packed], names=[*_COHORT, "keys", "counts"]
        )


def _scanned(
    shard: DataFrame,
    cells: Broadcast,
    step: int,
    buckets: int,
    counting: CountingConfig,
) -> DataFrame:
    """Scan one shard and count the phrases whose counting cycle is in progress."""

    def count_phrases(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key_buffer, buffer_size = defaultdict(list), 0
        for batch in batches:
            words = Ragged.of_bytes(batch["keys"]).values.view(np.uint64)
            for phrases in _iter_active_phrases(
                words, cells.value, step, counting.max_words
            ):
                for start_step in range(max(step - counting.shards + 1, 0), step + 1):
                    keys = phrases.keys[phrases.since == start_step]
                    key_buffer[phrases.length, start_step].append(keys)
                    buffer_size += len(keys)
            if buffer_size >= KEYS_PER_TASK:
                yield from _flush_counts(key_buffer, buckets)
                buffer_size = 0
        yield from _flush_counts(key_buffer, buckets)

    return map_batches(shard.select("keys"), count_phrases, _COUNTERS)


def _merge_counters(
    counters: DataFrame, step: int, cells: int, counting: CountingConfig
) -> DataFrame:
    """Merge counters into one row per cohort; `reached` lists the cells of newly frequent phrases.

    A cohort that completes its cycle keeps only its frequent phrases.
    """

    def merge_cohort(partial_counts: Group) -> Iterator[tuple]:
        bucket, length, start_step = (int(partial_counts[name][0]) for name in _COHORT)
        keys = np.frombuffer(b"".join(partial_counts["keys"]), np.uint64)
        counts = np.frombuffer(b"".join(partial_counts["counts"]), np.int64)
        is_old = np.repeat(
            partial_counts["is_old"],
            [len(packed) // 8 for packed in partial_counts["keys"]],
        )
        already_frequent = keys[is_old & (counts >= counting.min_count)]
        order = np.argsort(keys, kind="stable")
        keys = keys[order]
        group_starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
        keys = keys[group_starts]
        counts = np.add.reduceat(counts[order], group_starts)
        is_frequent = counts >= counting.min_count
        cells_to_update = np.unique(
            _range_partition_ids(
                np.setdiff1d(keys[is_frequent], already_frequent), cells
            )
        )
        if step == start_step + counting.shards - 1:
            keys = keys[is_frequent]
            counts = counts[is_frequent]
        yield bucket, length, start_step, keys.tobytes(), counts.tobytes(), np.int32(
            cells_to_update
        ).tobytes()

    return per_group(
        counters,
        _COHORT,
        merge_cohort,
        f"{_COUNTERS}, reached binary",
        rows_per_batch=1,
    )


def _run_counting_cycles(
    shards: DataFrame, words: int, counting: CountingConfig, staging: Staging
) -> tuple[DataFrame, np.ndarray]:
    """Run all counting cycles and return the frequent phrase cohorts and the final hash table."""
    spark = shards.sparkSession
    cells = np.full(min(words // WORDS_PER_CELL + 1, MAX_CELLS), _NEVER, np.uint8)
    num_buckets = math.ceil((words + 1) / counting.shards / WORDS_PER_BUCKET)
    active_cohorts = completed_cohorts = None
    step, last_start_step = 0, 0
    while step < last_start_step + counting.shards:
        broadcast_cells = spark.sparkContext.broadcast(cells)
        shard = shards.where(F.col("shard") == step % counting.shards)
        counters = _scanned(
            shard, broadcast_cells, step, num_buckets, counting
        ).selectExpr("*", "false is_old")
        if active_cohorts is not None:
            previous_counters = active_cohorts.where("NOT is_complete").select(
                *_COHORT, "keys", "counts", F.lit(True)
            )
            counters = counters.union(previous_counters)
        merged = _merge_counters(counters, step, len(cells), counting)
        is_complete = F.col("since") + counting.shards - 1 == step
        previous_cohorts = active_cohorts
        active_cohorts = staging.pin(merged.withColumn("is_complete", is_complete))
        broadcast_cells.destroy()
        if previous_cohorts is not None:
            staging.release(previous_cohorts)

        for length, packed in active_cohorts.select("length", "reached").collect():
            cells_to_update = np.frombuffer(packed, np.int32)
            cells[cells_to_update] = np.minimum(
                cells[cells_to_update], min(step + 1, _NEVER - 1)
            )
            if packed and length < counting.max_words:
                last_start_step = step + 1
        if step >= counting.shards - 1:
            newly_completed = staging.pin(
                active_cohorts.where("is_complete").select("keys", "counts")
            )
            completed_cohorts = (
                newly_completed
                if completed_cohorts is None
                else completed_cohorts.union(newly_completed)
            )
        step += 1
    return completed_cohorts, cells


def _encode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys = _words(batch).keys
        word_counts = keys.where(keys.values != 0).lengths
        yield pa.record_batch(
            {"lang": batch["lang"], "n": word_counts, "keys": keys.to_binary()}
        )


def _unpack_counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys, counts = (
            Ragged.of_bytes(column).values.view(np.int64) for column in batch.columns
        )
        yield pa.record_batch({"key": keys, "count": counts})


def _resolve_phrase_keys(
    texts: DataFrame, cells: Broadcast, max_words: int
) -> DataFrame:
    """Map each potentially frequent `key` to its `lang` and `phrase`, roughly once per task."""

    def resolve_phrases(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key_cache = np.zeros(KEYS_PER_TASK, np.uint64)
        for batch in batches:
            words = _words(batch)
            for length, positions, keys, _ in _iter_active_phrases(
                words.keys.values, cells.value, _NEVER - 1, max_words
            ):
                candidates = np.flatnonzero(
                    cells.value[_range_partition_ids(keys, len(cells.value))] < _NEVER
                )
                cache_misses = candidates[
                    key_cache[_range_partition_ids(keys[candidates], len(key_cache))]
                    != keys[candidates]
                ]
                keys, first_indices = np.unique(keys[cache_misses], return_index=True)
                key_cache[_range_partition_ids(keys, len(key_cache))] = keys
                positions = positions[cache_misses[first_indices]]
                tokens = (
                    words.vocabulary.take(words.codes[positions + offset])
                    for offset in range(length)
                )
                phrase = pc.binary_join_element_wise(*tokens, b" ").view(pa.string())
                lang = batch["lang"].take(
                    np.searchsorted(words.keys.offsets, positions, "right") - 1
                )
                yield pa.record_batch(
                    {"key": keys.view(np.int64), "lang": lang, "phrase": phrase}
                )

    return map_batches(texts, resolve_phrases, "key long, lang string, phrase string")


class FrequentPhrases(NamedTuple):
    """Each frequent `phrase` with its `lang` and `count`, and the word count `n` per `lang`."""

    phrases: DataFrame
    totals: DataFrame


def find_frequent_phrases(
    texts: DataFrame, counting: CountingConfig, staging: Staging
) -> FrequentPhrases:
    """Count frequent phrases, including single words. `lang` and `text` must be non-null.

    A-Z are lowercased. Texts are split into segments at line breaks and at . , ; : ! ? and segments
    into words at spaces and tabs. Phrases never cross a segment boundary, may overlap, and are
    identified by a 64-bit hash. The results are valid only while `staging` is open. See also
    `releasing_shuffles`.
    """
    spark = texts.sparkSession
    texts = texts.select("lang", "text", F.xxhash64("lang").alias("salt"))
    with releasing_shuffles(spark):
        encoded = map_batches(
            texts, _encode_batches, "lang string, n long, keys binary"
        )
        shard_id = F.monotonically_increasing_id() % counting.shards
        shards = staging.pin(encoded.withColumn("shard", shard_id), "shard")
        totals = staging.pin(shards.groupBy("lang").agg(F.sum("n").alias("n")))
        cohorts, cells = _run_counting_cycles(
            shards, totals.agg(F.sum("n")).first()[0] or 0, counting, staging
        )
        staging.release(shards)

        broadcast_cells = spark.sparkContext.broadcast(cells)
        counts = map_batches(cohorts, _unpack_counts, "key long, count long")
        phrase_lookup = (
            _resolve_phrase_keys(texts, broadcast_cells, counting.max_words)
            .repartition("key")
            .distinct()
        )
        phrases = staging.pin(phrase_lookup.join(counts, "key").drop("key"))
        broadcast_cells.destroy()
    return FrequentPhrases(phrases, totals)
