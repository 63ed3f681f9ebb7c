"""Merges the seed matches of a batch of texts into runs and selects candidates for alignment.

A run is a contiguous sequence of words that a text shares with a source. Most runs are a single
n-gram that matches by chance, so these steps all operate on arrays, before any text is fetched.
"""

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np

from papertrends.llm.batches import Group, Ragged
from papertrends.llm.chaining import MAX_GAP_WORDS, Match
from papertrends.llm.seeding import dense_rank_hashes
from papertrends.llm.words import GOLDEN_RATIO, mix64

# Texts are keyed by id and checksum, so different texts with a duplicate id stay distinct.
TEXT_KEYS = ("doc_id", "checksum")
SOURCE_KEYS = ("source_id", "source_checksum")
PAIR_DTYPE = np.dtype([("seed", np.int64), ("start", np.int32)])

Name = tuple[int, int]


def chosen(columns: Group, indexer: np.ndarray | slice) -> Group:
    """Select the same rows from every column."""
    return {name: column[indexer] for name, column in columns.items()}


def hash_text_keys(columns: Group, key_cols: Sequence[str]) -> np.ndarray:
    """Combine each row's id and checksum (`TEXT_KEYS` or `SOURCE_KEYS`) into one hash."""
    doc_ids, checksums = (columns[name] for name in key_cols)
    return mix64(mix64(doc_ids) + checksums.astype(np.uint64))


def _iter_tuples(columns: Group, names: Sequence[str]) -> Iterator[tuple]:
    return zip(*(columns[name].tolist() for name in names))


def _max_previous_end(runs: Group) -> np.ndarray:
    return np.maximum.accumulate(np.append(-1, runs["place"] + runs["length"]))[:-1]


def merged(anchors: Group, size: int) -> Group:
    """Merge overlapping or adjacent `size`-word anchors on the same diagonal into runs.

    The result is sorted by text and start. Adds `length`, the key hashes `text` and `source`, and
    `place`, a global position that keeps different texts far apart.
    """
    text_hashes = hash_text_keys(anchors, TEXT_KEYS)
    source_hashes = hash_text_keys(anchors, SOURCE_KEYS)
    source_offsets = (anchors["source_start"] - anchors["start"]).astype(np.uint64)
    diagonals = (text_hashes + source_offsets) * GOLDEN_RATIO + source_hashes
    order = np.argsort((dense_rank_hashes(diagonals) << 32) + anchors["start"])
    diagonals = diagonals[order]
    starts = anchors["start"][order]
    is_boundary = (diagonals[1:] != diagonals[:-1]) | (np.diff(starts) > size)
    runs = chosen(
        {**anchors, "text": text_hashes, "source": source_hashes},
        order[np.append(True, is_boundary)],
    )
    runs["length"] = starts[np.append(is_boundary, True)] + size - runs["start"]
    runs["place"] = (dense_rank_hashes(runs["text"]) << 32) + runs["start"]
    return chosen(runs, np.argsort(runs["place"]))


def filter_cross_text_matches(runs: Group) -> Group:
    """Keep only the runs whose source is a different text."""
    return chosen(runs, np.flatnonzero(runs["text"] != runs["source"]))


def _split_at_gaps(runs: Group, start_col: str) -> Group:
    """Split each `part` at gaps over `MAX_GAP_WORDS` along `start_col`, and sort the runs by part."""
    positions = (runs["part"] << 32) + runs[start_col]
    runs = chosen(runs | {"place": positions}, np.argsort(positions))
    return runs | {
        "part": np.cumsum(runs["place"] - _max_previous_end(runs) > MAX_GAP_WORDS)
    }


def group_nearby_matches(
    runs: Group, size: int, min_seeds: int
) -> tuple[Group, Ragged]:
    """Group cross-text matches by text pair, split them at gaps too wide to chain, and keep the
    groups with at least `min_seeds` n-grams of `size` words.

    Returns each group's keys and matched range in both texts, and its flattened `Match` fields.
    """

    def filter_by_min_seeds(runs: Group) -> Group:
        seed_counts = np.bincount(runs["part"], runs["length"] - size + 1)
        return chosen(runs, np.flatnonzero((seed_counts >= min_seeds)[runs["part"]]))

    pair_ids = dense_rank_hashes(runs["text"] * GOLDEN_RATIO + runs["source"])
    candidates = filter_cross_text_matches(
        filter_by_min_seeds(runs | {"part": pair_ids})
    )
    grouped = filter_by_min_seeds(
        _split_at_gaps(_split_at_gaps(candidates, "start"), "source_start")
    )
    group_starts = np.flatnonzero(np.diff(grouped["part"], prepend=-1))
    ranges = {name: grouped[name][group_starts] for name in (*TEXT_KEYS, *SOURCE_KEYS)}
    for start_col, end_col in ("start", "end"), ("source_start", "source_end"):
        ranges[start_col] = np.minimum.reduceat(grouped[start_col], group_starts)
        ranges[end_col] = np.maximum.reduceat(
            grouped[start_col] + grouped["length"], group_starts
        )
    fields = np.column_stack([grouped[name] for name in Match._fields]).astype(np.int32)
    return ranges, Ragged(
        fields.ravel(), np.append(group_starts, len(fields)) * len(Match._fields)
    )


def find_ambiguous_ranges(
    runs: Group, min_words: int
) -> Iterator[tuple[int, int, int, int]]:
    """Yield ranges covering each `min_words` window whose seeds all match, but not in one run."""
    group_starts = np.flatnonzero(runs["place"] > _max_previous_end(runs))
    group_ends = np.append(group_starts[1:], len(runs["place"]))
    range_ends = np.maximum.reduceat(runs["start"] + runs["length"], group_starts)
    for i in np.flatnonzero(range_ends - runs["start"][group_starts] >= min_words):
        group = chosen(runs, slice(group_starts[i], group_ends[i]))
        text_key = next(_iter_tuples(group, TEXT_KEYS))
        range_start = int(group["start"][0])
        for start, length in _iter_tuples(group, ("start", "length")):
            if length >= min_words:
                if start > range_start:
                    yield *text_key, range_start, start + min_words - 1
                range_start = max(range_start, start + length - min_words + 1)
        if range_ends[i] - range_start >= min_words:
            yield *text_key, range_start, int(range_ends[i])


def ragged_from_lengths(lengths: np.ndarray) -> Ragged:
    """Build an uninitialized ragged array, used only for its `rows` and `positions`."""
    offsets = np.append(0, np.cumsum(lengths))
    return Ragged(np.empty(offsets[-1]), offsets)


def find_exclusive_ngrams(anchors: Group, size: int) -> np.ndarray:
    """Return the ids, as used in `build_paired_seeds`, of n-grams that are repeated nowhere else."""
    is_aligned = anchors["source_start"] % size == 0
    exclusive = chosen(anchors, np.flatnonzero(anchors["is_sole"] & is_aligned))
    return mix64(
        hash_text_keys(exclusive, SOURCE_KEYS)
        + exclusive["source_start"].astype(np.uint64)
    )


def build_paired_seeds(
    runs: Group, size: int, min_words: int, exclusive_ids: np.ndarray
) -> Iterator[tuple[Name, bytes]]:
    """Build each text's packed seeds from pairs of nearby n-grams first seen in different places.

    An n-gram is identified by its position in its source. Only positions that are multiples of
    `size` are used, so every text matching that source picks the same n-grams. Each pair is hashed
    twice: with its distance, which tolerates substitutions, and with the sources between the two
    n-grams, which also tolerates insertions and deletions. Pairs with an n-gram in `exclusive_ids`
    are skipped, because no other text can contain them.
    """
    runs = filter_cross_text_matches(runs)
    runs = chosen(runs, runs["place"] + runs["length"] > _max_previous_end(runs))
    skipped_words = -runs["source_start"] % size
    ngrams = ragged_from_lengths((runs["length"] - skipped_words) // size)
    positions = (runs["place"] + skipped_words)[ngrams.rows] + size * ngrams.positions
    order = np.argsort(positions, kind="stable")
    positions = positions[order]
    run_indices = ngrams.rows[order]
    sources = runs["source"][run_indices]
    source_offsets = (runs["source_start"] - runs["place"])[run_indices]
    is_segment_start = np.ones(len(positions), bool)
    is_segment_start[1:] = (sources[1:] != sources[:-1]) | (
        abs(np.diff(source_offsets)) > size
    )
    ngram_ids = mix64(sources + (positions + source_offsets).view(np.uint64))
    shared = np.flatnonzero(~np.isin(ngram_ids, exclusive_ids))
    source_cumsum = np.cumsum(sources * is_segment_start)[shared]
    segment_ids = np.cumsum(is_segment_start)[shared]
    positions = positions[shared]
    run_indices = run_indices[shared]
    ngram_ids = ngram_ids[shared]

    window_starts = np.searchsorted(segment_ids, segment_ids, "right")
    window_ends = np.searchsorted(positions, positions + min_words, "right")
    windows = ragged_from_lengths(np.maximum(window_ends - window_starts, 0))
    left = windows.rows
    right = window_starts[left] + windows.positions
    pair_hashes = ngram_ids[left] * GOLDEN_RATIO + ngram_ids[right]
    gap_signatures = (positions[right] - positions[left]).view(
        np.uint64
    ), source_cumsum[right] - source_cumsum[left]
    text_ranks, starts = np.divmod(positions[left], 1 << 32)
    pairs = np.empty((2, len(left)), PAIR_DTYPE)
    pairs["seed"], pairs["start"] = (pair_hashes + np.array(gap_signatures)).view(
        np.int64
    ), starts

    text_offsets = np.flatnonzero(np.diff(text_ranks, prepend=-1, append=-1))
    text_keys = _iter_tuples(
        chosen(runs, run_indices[left[text_offsets[:-1]]]), TEXT_KEYS
    )
    return zip(
        text_keys,
        (pairs[:, start:end].tobytes() for start, end in pairwise(text_offsets)),
    )
