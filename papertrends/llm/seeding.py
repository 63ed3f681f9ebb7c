"""Finds every occurrence of the n-grams that appear more than once in a corpus.

Most n-grams are unique, so a row per n-gram would be expensive. Instead, each block of texts first
shuffles a 4-byte fingerprint per distinct n-gram, and gets back a bitmap marking those that also
occur in another block.
"""

from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from papertrends.llm.batches import Ragged
from papertrends.llm.words import GOLDEN_RATIO, mix64
from papertrends.workspace import Staging

# Compare words by 32 bits of their hash, since a single matching word can complete a passage.
CODE = np.dtype(np.uint32)
BLOCK_WORDS = 500_000
BUCKET_WORDS = 2_000_000


def unpack_codes(codes: pa.Array) -> Ragged:
    """Unpack binary-encoded texts or excerpts into a ragged array of word codes."""
    packed = Ragged.of_bytes(codes)
    return Ragged(packed.values.view(CODE), packed.offsets // CODE.itemsize)


def hash_all_ngrams(words: Ragged, size: int) -> Ragged:
    """Hash every n-gram of `size` words in each text."""
    hashes = words.values.astype(np.uint64)
    is_complete = np.ones(len(words.values), bool)
    for shift in range(1, size):
        hashes *= GOLDEN_RATIO
        hashes[:-shift] += words.values[shift:]
        is_complete[words.offsets[words.offsets >= shift] - shift] = False
    counts = np.maximum(words.lengths - size + 1, 0)
    return Ragged(mix64(hashes[is_complete]), np.append(0, np.cumsum(counts)))


def _sort_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sort unsigned hashes. Return the sort indices, sorted values and a first-occurrence mask."""
    # Pack each index into the low bits. The few hashes that tie on the high bits may need a re-sort.
    index_mask = np.uint64((1 << len(hashes).bit_length()) - 1)
    order = np.sort(hashes & ~index_mask | np.arange(len(hashes), dtype=np.uint64))
    order = np.bitwise_and(order, index_mask, out=order).view(np.int64)
    sorted_hashes = hashes[order]
    if (sorted_hashes[1:] < sorted_hashes[:-1]).any():
        fixup_order = np.argsort(sorted_hashes, kind="stable")
        order = order[fixup_order]
        sorted_hashes = sorted_hashes[fixup_order]
    is_first = np.ones(len(sorted_hashes), bool)
    is_first[1:] = sorted_hashes[1:] != sorted_hashes[:-1]
    return order, sorted_hashes, is_first


def dense_rank_hashes(hashes: np.ndarray) -> np.ndarray:
    """Return the zero-based dense rank of each unsigned hash."""
    order, _, is_first = _sort_hashes(hashes)
    ranks = np.empty_like(order)
    ranks[order] = np.cumsum(is_first) - 1
    return ranks


def _hash_block_ngrams(block: pa.Table, size: int) -> Ragged:
    return hash_all_ngrams(unpack_codes(block["codes"].combine_chunks()), size)


def _shared_bits(bucket: pa.Table) -> pa.Table:
    fingerprints = unpack_codes(bucket["packed"].combine_chunks())
    # Sorting values packed with their indices is several times faster than argsort.
    sorted_keys = np.sort(
        (fingerprints.values.astype(np.int64) << 32)
        + np.arange(len(fingerprints.values))
    )
    duplicate_indices = np.flatnonzero(np.diff(sorted_keys >> 32) == 0)
    is_shared = np.zeros(len(sorted_keys), bool)
    is_shared[
        sorted_keys[np.append(duplicate_indices, duplicate_indices + 1)] & 0xFFFFFFFF
    ] = True
    block_masks = np.split(is_shared, fingerprints.offsets[1:-1])
    packed = pa.array([np.packbits(mask).tobytes() for mask in block_masks])
    return bucket.select(["block", "bucket"]).append_column("packed", packed)


def repeated_grams(texts: DataFrame, size: int, staging: Staging) -> DataFrame:
    """Find the repeated n-grams in the `codes` column of materialized texts.

    Returns `doc_id`, `checksum`, `seed` and `start`. There are no false negatives, but fingerprint
    collisions cause a few false positives. Each text's rows are contiguous within one partition.
    """
    total_words = texts.agg(F.sum("words")).first()[0] or 0
    num_buckets = total_words // BUCKET_WORDS + 1
    bucket_width = np.uint64((2**64 - 1) // num_buckets)

    def find_bucket_offsets(distinct_hashes: np.ndarray) -> list[int]:
        """Return bucket boundaries in the sorted hashes. A block emits only non-empty buckets."""
        bucket_ids = (distinct_hashes // bucket_width).view(np.int64)
        return np.flatnonzero(np.diff(bucket_ids, prepend=-1, append=-1)).tolist()

    def build_fingerprints(block: pa.Table) -> pa.Table:
        sorted_hashes = np.sort(_hash_block_ngrams(block, size).values)
        distinct_hashes = np.append(
            sorted_hashes[:1],
            sorted_hashes[1:][sorted_hashes[1:] != sorted_hashes[:-1]],
        )
        offsets = np.array(find_bucket_offsets(distinct_hashes) or [0])
        bucket_ids = (distinct_hashes[offsets[:-1]] // bucket_width).view(np.int64)
        packed = Ragged(distinct_hashes.astype(np.uint32), offsets).to_binary()
        block_ids = np.full_like(bucket_ids, block["block"][0].as_py())
        return pa.table({"block": block_ids, "bucket": bucket_ids, "packed": packed})

    def select_repeated_seeds(block: pa.Table, shared_bitmaps: pa.Table) -> pa.Table:
        ngrams = _hash_block_ngrams(block, size)
        order, sorted_hashes, is_first = _sort_hashes(ngrams.values)
        first_indices = np.flatnonzero(is_first)
        is_repeated = ~(is_first & np.roll(is_first, -1))
        bitmaps = shared_bitmaps.sort_by("bucket")["packed"].to_pylist()
        for (start, end), packed in zip(
            pairwise(find_bucket_offsets(sorted_hashes[is_first])), bitmaps, strict=True
        ):
            is_shared = np.unpackbits(
                np.frombuffer(packed, np.uint8), count=end - start
            )
            is_repeated[first_indices[start:end]] |= is_shared.view(bool)
        is_seed = np.empty_like(is_repeated)
        is_seed[order] = is_repeated
        seed_indices = np.flatnonzero(is_seed)
        text_indices = Ragged(
            seed_indices, np.searchsorted(seed_indices, ngrams.offsets)
        ).rows
        text_keys = {
            name: block[name].take(text_indices) for name in ("doc_id", "checksum")
        }
        starts = (seed_indices - ngrams.offsets[text_indices]).astype(np.int32)
        return pa.table(
            {
                **text_keys,
                "seed": ngrams.values[seed_indices].view(np.int64),
                "start": starts,
            }
        )

    block_id = F.pmod(
        F.xxhash64("doc_id", "checksum"), F.lit(total_words // BLOCK_WORDS + 1)
    )
    blocks = texts.withColumn("block", block_id).groupBy("block")
    message_schema = "block long, bucket long, packed binary"
    fingerprints = blocks.applyInArrow(build_fingerprints, message_schema)
    shared_bitmaps = staging.pin(
        fingerprints.groupBy("bucket").applyInArrow(_shared_bits, message_schema)
    )
    return blocks.cogroup(shared_bitmaps.groupBy("block")).applyInArrow(
        select_repeated_seeds, "doc_id long, checksum int, seed long, start int"
    )
