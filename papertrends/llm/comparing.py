"""Compares text excerpts with excerpts of their sources, in batches of requests.

A request identifies a text and a source, the `chain` of their matches, and the range it spans in
each. Its excerpts, `codes` and `source_codes`, include `margin` extra words on both sides. Most
requests come from a common phrase, so vectorized filters are applied before alignment.
"""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa

from papertrends.llm.batches import Ragged
from papertrends.llm.chaining import Match, Passage, align
from papertrends.llm.seeding import CODE, unpack_codes, hash_all_ngrams
from papertrends.llm.shared_runs import TEXT_KEYS, ragged_from_lengths
from papertrends.llm.words import mix64

# A batch of rows of one record type, as (type name, columns).
Rows = tuple[str, Mapping]

_FILTER_BATCH_SIZE = 1_000
_ALIGN_BATCH_SIZE = 2_000
_ALIGN_BATCH_BYTES = 8 << 20
_PAIR_TABLE_BITS = 21
_VALUE_BITS = 62 - _FILTER_BATCH_SIZE.bit_length()


@dataclass(frozen=True)
class MatchConfig:
    """Thresholds for detecting a repeated passage.

    min_words: minimum passage length; must be at least twice the seed length.
    seed_words: seed length; defaults to the exact-match length guaranteed in every passage.
    words_per_edit: minimum number of words per edit; 5 means 80% identity.
    """

    min_words: int = 50
    seed_words: int | None = None
    words_per_edit: int = 5

    def __post_init__(self):
        if self.seed_words is None:
            lengths = range(self.min_words, self.min_words + self.words_per_edit)
            run_length = min(
                length // (length // self.words_per_edit + 1) for length in lengths
            )
            object.__setattr__(
                self, "seed_words", max(min(run_length, self.min_words // 2), 1)
            )
        if not 0 < 2 * self.seed_words <= self.min_words:
            raise ValueError("A passage must be at least two seeds long.")

    def intact_grams(self, size: int) -> int:
        """Return the minimum `size`-gram overlap between the shortest passages and their source."""
        lengths = range(self.min_words, self.min_words + self.words_per_edit)
        return min(
            length + 1 - size * (length // self.words_per_edit + 1)
            for length in lengths
        )

    @cached_property
    def least_shared(self) -> tuple[int, int]:
        """The minimum numbers of unigrams and bigrams that a passage shares with its source."""
        return self.intact_grams(1), self.intact_grams(2)

    @cached_property
    def min_seeds(self) -> int:
        """The seed count that triggers alignment: half the number guaranteed in every passage."""
        return max(self.intact_grams(self.seed_words) // 2, 1)


class _Excerpts(NamedTuple):
    """One side's excerpts, their `start` offsets, and whether the texts may continue past them."""

    words: Ragged
    start: np.ndarray
    may_go_on: np.ndarray

    @classmethod
    def of(cls, requests: pa.RecordBatch, prefix: str = "") -> Self:
        words = unpack_codes(requests[f"{prefix}codes"])
        margin = requests["margin"].to_numpy()
        start = np.maximum(requests[f"{prefix}start"].to_numpy() - margin, 0)
        end = requests[f"{prefix}end"].to_numpy() + margin
        return cls(words, start, start + words.lengths == end)


def _unpack_matches(requests: pa.RecordBatch) -> Ragged:
    """Unpack each request's matches into a matrix with one row per match."""
    fields = unpack_codes(requests["chain"])
    width = len(Match._fields)
    return Ragged(
        fields.values.astype(np.int64).reshape(-1, width), fields.offsets // width
    )


def _take_key_columns(
    requests: pa.RecordBatch, rows: np.ndarray
) -> dict[str, pa.Array]:
    return {name: requests[name].take(rows) for name in (*TEXT_KEYS, "source_id")}


def _passes_overlap_prefilter(
    own: Ragged, other: Ragged, matching: MatchConfig
) -> np.ndarray:
    """Apply a fast, approximate prefilter for `_has_min_overlap`.

    Source bigrams are marked in one shared hash table, so collisions can only overestimate overlap.
    """

    def hash_bigrams(words: Ragged) -> np.ndarray:
        hashes = mix64(np.arange(len(words))).astype(CODE).repeat(words.lengths)
        hashes += words.values * CODE.type(31)
        hashes[:-1] += words.values[1:]
        return (hashes >> (32 - _PAIR_TABLE_BITS)).astype(np.intp)

    in_source = np.zeros(1 << _PAIR_TABLE_BITS, bool)
    in_source[hash_bigrams(other)] = True
    hits = np.flatnonzero(in_source[hash_bigrams(own)])
    return np.diff(np.searchsorted(hits, own.offsets)) >= matching.least_shared[1]


def _count_common_values(
    own: Ragged, other: Ragged
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index and per-side counts of each value found on both sides of a row."""
    keys = [
        ((side.rows << _VALUE_BITS) + side.values.astype(np.int64)) * 2
        for side in (own, other)
    ]
    keys, counts = np.unique(np.append(keys[0], keys[1] + 1), return_counts=True)
    common = np.flatnonzero((keys[:-1] ^ keys[1:]) == 1)
    return keys[common] >> (_VALUE_BITS + 1), counts[common], counts[common + 1]


def _has_min_overlap(own: Ragged, other: Ragged, matching: MatchConfig) -> np.ndarray:
    """Return a mask of the excerpt pairs that share enough unigrams and bigrams for a passage."""
    min_unigrams, min_bigrams = matching.least_shared
    rows, *counts = _count_common_values(own, other)
    has_min_unigrams = np.bincount(rows, np.minimum(*counts), len(own)) >= min_unigrams
    bigrams = hash_all_ngrams(own, 2), hash_all_ngrams(other, 2)
    rows, bigram_counts, _ = _count_common_values(
        *(side.with_values(side.values >> (64 - _VALUE_BITS)) for side in bigrams)
    )
    return has_min_unigrams & (
        np.bincount(rows, bigram_counts, len(own)) >= min_bigrams
    )


def _should_align(requests: pa.RecordBatch, matching: MatchConfig) -> np.ndarray:
    """Return a mask of the requests with enough overlap to align.

    A request skips the filters if its margin was widened, meaning it already passed them, or if one
    of its exact matches is long enough to be a passage.
    """
    matches = _unpack_matches(requests)
    min_words = matching.min_words
    longest_match = np.maximum.reduceat(matches.values[:, -1], matches.offsets[:-1])
    is_candidate = (requests["margin"].to_numpy() > min_words) | (
        longest_match >= min_words
    )
    remaining = np.flatnonzero(~is_candidate)
    for predicate in _passes_overlap_prefilter, _has_min_overlap:
        if len(remaining):
            sides = (
                unpack_codes(requests[column].take(remaining))
                for column in ("codes", "source_codes")
            )
            remaining = remaining[predicate(*sides, matching)]
    is_candidate[remaining] = True
    return is_candidate


def _extract_flanks(requests: pa.RecordBatch, flank_words: int) -> Iterator[Rows]:
    """Yield the gaps between matches and up to `flank_words` words on either side of the chain.

    Each flank includes one word from each adjacent match.
    """
    if not len(requests):
        return
    (words, start, _), matches = _Excerpts.of(requests), _unpack_matches(requests)
    shifts = words.offsets[:-1] - start
    first_indices = matches.offsets[:-1]
    positions = matches.values[:, 0] + shifts[matches.rows]
    order = np.argsort(positions, kind="stable")
    positions = positions[order]
    lengths = matches.values[order, -1]
    last_matched = np.maximum.accumulate(positions + lengths - 1)
    gap_starts = np.roll(last_matched, 1)
    tail_starts = last_matched[matches.offsets[1:] - 1]
    gap_starts[first_indices] = np.maximum(
        positions[first_indices] - flank_words, words.offsets[:-1]
    )
    gaps = np.flatnonzero(positions > gap_starts)
    rows = np.append(matches.rows[gaps], np.arange(len(requests)))
    starts = np.append(gap_starts[gaps], tail_starts)
    ends = np.append(
        positions[gaps] + 1,
        np.minimum(tail_starts + 1 + flank_words, words.offsets[1:]),
    )
    flanks = ragged_from_lengths(ends - starts)
    codes = flanks.with_values(
        words.values[starts.repeat(flanks.lengths) + flanks.positions]
    ).to_binary()
    yield "flank", {
        **_take_key_columns(requests, rows),
        "start": starts - shifts[rows],
        "codes": codes,
    }


def _split_at_offsets(values: Sequence, offsets: np.ndarray) -> list[Sequence]:
    return [values[start:end] for start, end in pairwise(offsets.tolist())]


def _flatten_to_columns(
    record_lists: Sequence[Sequence[tuple]], width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Flatten lists of tuples, returning each tuple's list index and one column per field."""
    fields = np.array(
        [field for records in record_lists for record in records for field in record],
        np.int64,
    )
    return (
        np.arange(len(record_lists)).repeat(list(map(len, record_lists))),
        fields.reshape(-1, width).T,
    )


def _align_requests(
    requests: pa.RecordBatch, matching: MatchConfig, with_flanks: bool
) -> Iterator[Rows]:
    text = _Excerpts.of(requests)
    source = _Excerpts.of(requests, "source_")
    matches = _unpack_matches(requests)
    shifts = np.column_stack((text.start, source.start, np.zeros_like(text.start)))
    relative_matches = list(
        map(Match, *(matches.values - shifts[matches.rows]).T.tolist())
    )
    excerpts = (
        _split_at_offsets(side.words.values, side.words.offsets)
        for side in (text, source)
    )
    alignment_inputs = list(
        zip(_split_at_offsets(relative_matches, matches.offsets), *excerpts)
    )
    passages, boundary_matches = zip(
        *align(alignment_inputs, matching.words_per_edit, matching.min_words)
    )

    rows, (*positions, lengths) = _flatten_to_columns(
        boundary_matches, len(Match._fields)
    )
    flank_words = matching.min_words // 2
    needs_context = np.zeros(len(requests), bool)
    for (words, start, may_continue), pos in zip((text, source), positions):
        is_near_start = (pos < flank_words) & (start[rows] > 0)
        is_near_end = (
            pos + lengths > words.lengths[rows] - flank_words
        ) & may_continue[rows]
        needs_context[rows[is_near_start | is_near_end]] = True
    yield "request", requests.drop_columns(["codes", "source_codes"]).filter(
        needs_context
    )

    rows, fields = _flatten_to_columns(passages, len(Passage._fields))
    if with_flanks:
        yield from _extract_flanks(
            requests.filter(np.bincount(rows, minlength=len(requests)) == 0),
            flank_words,
        )
    rows, fields = rows[~needs_context[rows]], fields[:, ~needs_context[rows]]
    fields[:2] += text.start[rows]
    fields[2:4] += source.start[rows]
    yield "passage", _take_key_columns(requests, rows) | dict(
        zip(Passage._fields, fields)
    )


def compare(
    batches: Iterable[pa.RecordBatch], matching: MatchConfig, with_flanks: bool
) -> Iterator[Rows]:
    """Yield `passage` rows for each request, or the `request` itself if its alignment may extend
    beyond its excerpts.

    If `with_flanks` is set, also yield the text's `flank` rows for requests with no passage yet.
    """
    buffered = []
    for batch in batches:
        for start in range(0, len(batch), _FILTER_BATCH_SIZE):
            requests = batch[start : start + _FILTER_BATCH_SIZE]
            is_candidate = _should_align(requests, matching)
            if with_flanks:
                yield from _extract_flanks(
                    requests.filter(~is_candidate), matching.min_words // 2
                )
            if is_candidate.any():
                buffered.append(requests.filter(is_candidate))
            buffered_bytes = sum(part.nbytes for part in buffered)
            if (
                sum(map(len, buffered)) >= _ALIGN_BATCH_SIZE
                or buffered_bytes >= _ALIGN_BATCH_BYTES
            ):
                requests, buffered = pa.concat_batches(buffered), []
                yield from _align_requests(requests, matching, with_flanks)
    if buffered:
        yield from _align_requests(pa.concat_batches(buffered), matching, with_flanks)
