"""Chains the exact matches between two texts and aligns the words along each chain.

Chaining follows Abouelhoda and Ohlebusch, "Chaining algorithms for multiple genome
comparison" (2005). Alignment uses the furthest-reaching diagonals of Ukkonen (1985).
"""

import heapq
from bisect import bisect_right
from collections.abc import Generator, Iterator, Sequence
from itertools import accumulate, batched, islice, pairwise
from operator import eq
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

GAP_COST = 0.05
MAX_GAP_WORDS = 100

_NO_CHAIN = (float("-inf"), -1)
_STRIDE = 16
_MAX_STRIDE = 1_024
_SCALAR_PAIR_THRESHOLD = 8
_WORDS_PER_BATCH = 1 << 22

# The fields of a `Match` and the cumulative edit count before it.
_Step = tuple[tuple[int, int, int], int]


class Match(NamedTuple):
    """An exact match of `length` words, at `start` in a text and `source_start` in its source."""

    start: int
    source_start: int
    length: int

    @property
    def end(self) -> int:
        return self.start + self.length

    @property
    def source_end(self) -> int:
        return self.source_start + self.length


class Passage(NamedTuple):
    """Two word ranges aligned with `edits` insertions, deletions and substitutions."""

    start: int
    end: int
    source_start: int
    source_end: int
    edits: int


class MaxFenwickTree:
    """A Fenwick tree for prefix maxima, with O(log n) updates and queries."""

    def __init__(self, size: int):
        self._tree = [_NO_CHAIN] * (size + 1)

    def offer(self, index: int, entry: tuple[float, int]) -> None:
        while index < len(self._tree) and self._tree[index] < entry:
            self._tree[index] = entry
            index += index & -index

    def best(self, index: int) -> tuple[float, int]:
        maximum = _NO_CHAIN
        while index:
            maximum = max(maximum, self._tree[index])
            index &= index - 1
        return maximum


def score_chains(matches: Sequence[Match]) -> list[tuple[float, int]]:
    """Return the score and predecessor index of the best chain ending at each match.

    `matches` must be sorted by start. A chain scores one per matched word, minus `GAP_COST` per
    word skipped in either text. A sweep over the text inserts each finished match into the tree,
    keyed by its end position in the source.
    """
    source_ends = sorted({source_start + length for _, source_start, length in matches})
    tree = MaxFenwickTree(len(source_ends))
    pending = []
    best = []
    for index, (start, source_start, length) in enumerate(matches):
        while pending and pending[0][0] <= start:
            end, source_end, finished_index = heapq.heappop(pending)
            score = best[finished_index][0] + GAP_COST * (end + source_end)
            tree.offer(bisect_right(source_ends, source_end), (score, finished_index))
        score, predecessor = tree.best(bisect_right(source_ends, source_start))
        gain = score - GAP_COST * (start + source_start)
        best.append((length + gain, predecessor) if gain > 0 else (length, -1))
        heapq.heappush(pending, (start + length, source_start + length, index))
    return best


def build_chains(matches: Sequence[Match]) -> Iterator[list[Match]]:
    """Partition the matches into collinear chains, best first, splitting chains at large gaps."""
    matches = sorted(matches)
    if len(matches) == 1:
        yield matches
        return
    best = score_chains(matches)
    unused = set(range(len(matches)))
    for index in sorted(unused, key=best.__getitem__, reverse=True):
        chain = []
        while index in unused and not (
            chain and _exceeds_max_gap(matches[index], chain[-1])
        ):
            unused.remove(index)
            chain.append(matches[index])
            index = best[index][1]
        if chain:
            yield chain[::-1]


def _exceeds_max_gap(earlier: Match, later: Match) -> bool:
    return (
        max(later.start - earlier.end, later.source_start - earlier.source_end)
        > MAX_GAP_WORDS
    )


def _wavefronts(
    words: Sequence[int], source: Sequence[int]
) -> Iterator[dict[int, int]]:
    """Yield the furthest position reached in `words` on each diagonal after 0, 1, 2, ... edits."""
    length, source_length = len(words), len(source)
    wavefront = {0: 0}
    while True:
        for diagonal, pos in wavefront.items():
            while (
                pos < length
                and pos + diagonal < source_length
                and words[pos] == source[pos + diagonal]
            ):
                pos += 1
            wavefront[diagonal] = pos
        yield wavefront
        for diagonal, pos in list(wavefront.items()):
            for next_diagonal, next_pos in (
                (diagonal, pos + 1),
                (diagonal - 1, pos + 1),
                (diagonal + 1, pos),
            ):
                if (
                    wavefront.get(next_diagonal, -1)
                    < next_pos
                    <= min(length, source_length - next_diagonal)
                ):
                    wavefront[next_diagonal] = next_pos


def edit_distance(
    words: Sequence[int], source: Sequence[int], max_edits: int
) -> int | None:
    """Return the Levenshtein distance between two sequences, or None if it exceeds `max_edits`."""
    if abs(len(source) - len(words)) > max_edits:
        return None
    max_length = max(len(words), len(source))
    num_shared = sum(map(set(source).__contains__, words))
    if max_length - num_shared > max_edits:
        return None
    if num_shared in (0, sum(map(eq, words, source))):
        return max_length - num_shared
    for edits, wavefront in enumerate(
        islice(_wavefronts(words, source), max_edits + 1)
    ):
        if wavefront.get(len(source) - len(words)) == len(words):
            return edits
    return None


def _match_length(
    words: Sequence[int], source: Sequence[int], pos: int, source_pos: int
) -> int:
    """Return the length of the exact match at two positions, assuming the first words match."""
    length = 1
    max_length = min(len(words) - pos, len(source) - source_pos)
    while length < max_length and words[pos + length] == source[source_pos + length]:
        length += 1
        while length % _STRIDE == 0 and (end := length + _STRIDE) <= max_length:
            if (
                words[pos + length : pos + end]
                != source[source_pos + length : source_pos + end]
            ):
                break
            length = end
    return length


def _extend_alignment(
    words: Sequence[int], source: Sequence[int], x_drop: int
) -> list[tuple[Match, int]]:
    """Return the exact matches in the best X-drop extension, each with its cumulative edit count.

    Extension begins at the start of both texts. A path scores +1 per matched word and -1 per edit,
    and is pruned once it falls more than `x_drop` below the best score.
    """
    length, source_length = len(words), len(source)
    wavefront = {0: (0, 0, None)} if length and source_length else {}
    best_score = 0
    edits = 0
    best_path = None
    best_weighted_score = float("-inf")
    while wavefront:
        next_wavefront = {}
        for diagonal, (pos, matched, path) in wavefront.items():
            source_pos = pos + diagonal
            if words[pos] == source[source_pos]:
                run_length = _match_length(words, source, pos, source_pos)
                path = pos, source_pos, run_length, edits, path
                pos = pos + run_length
                source_pos = source_pos + run_length
                matched = matched + run_length
                best_score = max(best_score, matched - edits)
                if (
                    weighted_score := matched * (x_drop + 1) - edits
                ) > best_weighted_score:
                    best_path = path
                    best_weighted_score = weighted_score
            if (
                matched - edits <= best_score - x_drop
                or pos == length
                or source_pos == source_length
            ):
                continue
            # This is the alignment's hot loop, so the three edit operations are unrolled.
            if (next_pos := pos + 1) < length:
                candidate = next_pos, matched, path
                if source_pos + 1 < source_length:
                    existing = next_wavefront.setdefault(diagonal, candidate)
                    if existing[0] < next_pos or (
                        existing[1] < matched and existing[0] == next_pos
                    ):
                        next_wavefront[diagonal] = candidate
                existing = next_wavefront.setdefault(diagonal - 1, candidate)
                if existing[0] < next_pos or (
                    existing[1] < matched and existing[0] == next_pos
                ):
                    next_wavefront[diagonal - 1] = candidate
            if source_pos + 1 < source_length:
                existing = next_wavefront.get(diagonal + 1)
                if (
                    existing is None
                    or existing[0] < pos
                    or (existing[1] < matched and existing[0] == pos)
                ):
                    next_wavefront[diagonal + 1] = pos, matched, path
        wavefront, edits = next_wavefront, edits + 1
    steps = []
    while best_path:
        pos, source_pos, run_length, edits, best_path = best_path
        steps.append((Match(pos, source_pos, run_length), edits))
    return steps[::-1]


def _match_lengths(
    windows: np.ndarray,
    pos: np.ndarray,
    source_pos: np.ndarray,
    max_lengths: np.ndarray,
):
    """Vectorized `_match_length` over sliding `windows` of words, using increasing strides."""
    lengths = np.zeros(len(pos), int)
    active = np.arange(len(pos))
    stride = _STRIDE
    while len(active):
        offsets = lengths[active]
        chunks = windows[:, :stride]
        is_mismatch = (
            chunks[pos[active] + offsets] != chunks[source_pos[active] + offsets]
        )
        matched = is_mismatch.argmax(axis=1)
        matched[(matched == 0) & ~is_mismatch[:, 0]] = stride
        lengths[active] = offsets = offsets + matched
        active = active[(matched == stride) & (offsets < max_lengths[active])]
        stride = min(8 * stride, _MAX_STRIDE)
    return np.minimum(lengths, max_lengths)


def _can_match_within_edits(
    words: np.ndarray, pos: np.ndarray, source_pos: np.ndarray, max_edits: int
) -> np.ndarray:
    """Return a mask of the position pairs that can reach a matching word within `max_edits`."""
    offsets = np.arange(max_edits + 1)[:, None]
    source = words[source_pos + offsets]
    has_match = np.zeros(len(pos), bool)
    for word in words[pos + offsets]:
        has_match |= (source == word).any(axis=0)
    return has_match


def _max_per_key(
    scratch: np.ndarray, keys: np.ndarray, values: np.ndarray
) -> np.ndarray:
    """Return the maximum value for each element's key. Every key must be an index of `scratch`."""
    scratch[keys] = values
    np.maximum.at(scratch, keys, values)
    return scratch[keys]


def _extend_alignments(
    pairs: Sequence[tuple[np.ndarray, np.ndarray]], x_drop: int
) -> list[list[_Step]]:
    """Vectorized `_extend_alignment` that advances the wavefronts of all pairs one edit at a time.

    Vectorization is not worth its overhead for a few pairs, so the longest-running ones fall back
    to `_extend_alignment`.
    """
    if len(pairs) <= _SCALAR_PAIR_THRESHOLD:
        return [
            _extend_alignment(words.data, source.data, x_drop)
            for words, source in pairs
        ]
    texts = [text for pair in pairs for text in pair]
    words = np.concatenate([*texts, np.zeros(_MAX_STRIDE + x_drop, texts[0].dtype)])
    bounds = np.cumsum([0, *map(len, texts)])
    starts = bounds[:-1:2].copy()
    source_starts = bounds[1::2].copy()
    source_ends = bounds[2::2].copy()
    windows = sliding_window_view(words, _MAX_STRIDE)
    scratch = np.empty(len(words) + len(pairs), int)

    pair_ids = np.flatnonzero((starts < source_starts) & (source_starts < source_ends))
    pos = starts[pair_ids]
    source_pos = source_starts[pair_ids]
    matched = np.zeros_like(pair_ids)
    path_ids = np.full_like(pair_ids, -1)
    best_scores = np.zeros(len(pairs), int)
    edits = 0
    paths = [np.empty((7, 0), int)]
    num_steps = 0
    while np.count_nonzero(pair_ids[1:] != pair_ids[:-1]) >= _SCALAR_PAIR_THRESHOLD:
        hits = np.flatnonzero(words[pos] == words[source_pos])
        hit_pairs = pair_ids[hits]
        hit_positions = (pos[hits], source_pos[hits])
        remaining = np.minimum(
            source_starts[hit_pairs] - hit_positions[0],
            source_ends[hit_pairs] - hit_positions[1],
        )
        run_lengths = _match_lengths(windows, *hit_positions, remaining)
        edit_counts = np.full_like(hits, edits)
        for column in pos, source_pos, matched:
            column[hits] += run_lengths
        paths.append(
            np.array(
                [
                    hit_pairs,
                    *hit_positions,
                    run_lengths,
                    edit_counts,
                    path_ids[hits],
                    matched[hits],
                ]
            )
        )
        path_ids[hits], num_steps = np.arange(
            num_steps, num_steps + len(hits)
        ), num_steps + len(hits)

        remaining = source_starts[pair_ids] - pos
        source_remaining = source_ends[pair_ids] - source_pos
        running_max = np.maximum.accumulate((pair_ids << 32) + matched) & 0xFFFFFFFF
        is_active = matched + x_drop > np.maximum(
            running_max, best_scores[pair_ids] + edits
        )
        is_active &= (remaining > 0) & (source_remaining > 0)
        if not edits:
            is_active &= _can_match_within_edits(words, pos, source_pos, x_drop)
        np.maximum.at(best_scores, hit_pairs, matched[hits] - edits)
        in_text = is_active & (remaining > 1)
        in_source = is_active & (source_remaining > 1)

        # The packed priority sorts by position, then by matched words (which trail the position by
        # at most `edits`), then by order in the wavefront.
        diagonals = starts[pair_ids] + source_pos - pos
        index_bits = len(pos).bit_length()
        priority = ((pos * (edits + 2) + matched) << index_bits) + np.arange(
            len(pos), 0, -1
        )
        next_priority = priority + ((edits + 2) << index_bits)
        # The three moves: substitute a word, skip a text word, skip a source word.
        is_valid_move = np.column_stack((in_text & in_source, in_text, in_source))
        targets = np.column_stack((diagonals, diagonals - 1, diagonals + 1))[
            is_valid_move
        ]
        move_priorities = np.column_stack((next_priority, next_priority, priority))[
            is_valid_move
        ]

        # Keep the highest-priority move per diagonal, with diagonals in first-seen order.
        negated_indices = -np.arange(len(targets))
        next_diagonals = targets[
            np.flatnonzero(
                negated_indices == _max_per_key(scratch, targets, negated_indices)
            )
        ]
        np.maximum.at(scratch, targets, move_priorities)
        parents = len(pos) - (scratch[next_diagonals] & ((1 << index_bits) - 1))
        diagonal_shift = next_diagonals - diagonals[parents]
        pos = pos[parents] + (diagonal_shift <= 0)
        source_pos = source_pos[parents] + (diagonal_shift >= 0)
        pair_ids = pair_ids[parents]
        matched = matched[parents]
        path_ids = path_ids[parents]
        edits = edits + 1

    hit_pairs, pos, source_pos, run_lengths, edit_counts, predecessors, matched = (
        np.concatenate(paths, axis=1)
    )
    weighted_scores = matched * (x_drop + 1) - edit_counts
    best_paths = np.full(len(pairs), num_steps)
    best_indices = np.flatnonzero(
        weighted_scores == _max_per_key(scratch, hit_pairs, weighted_scores)
    )
    np.minimum.at(best_paths, hit_pairs[best_indices], best_indices)
    on_best_path = np.zeros(num_steps, bool)
    cursors = best_paths[best_paths < num_steps]
    while len(cursors := cursors[cursors >= 0]):
        on_best_path[cursors], cursors = True, predecessors[cursors]
    step_ids = np.flatnonzero(on_best_path)
    step_ids = step_ids[np.argsort(hit_pairs[step_ids], kind="stable")]
    hit_pairs = hit_pairs[step_ids]
    fields = (
        pos[step_ids] - starts[hit_pairs],
        source_pos[step_ids] - source_starts[hit_pairs],
        run_lengths[step_ids],
    )
    steps = list(
        zip(zip(*(field.tolist() for field in fields)), edit_counts[step_ids].tolist())
    )
    offsets = np.searchsorted(hit_pairs, np.arange(len(pairs) + 1)).tolist()
    extensions = [steps[start:end] for start, end in pairwise(offsets)]
    for unfinished_id in set(pair_ids.tolist()):
        (extensions[unfinished_id],) = _extend_alignments(
            [pairs[unfinished_id]], x_drop
        )
    return extensions


def _extend_alignments_in_batches(
    pairs: Sequence[tuple[np.ndarray, np.ndarray]], x_drop: int
) -> Iterator[list[_Step]]:
    """Run `_extend_alignments` in batches of bounded word count, since it copies its input."""
    batch_ids = (
        np.cumsum([len(words) + len(source) for words, source in pairs])
        // _WORDS_PER_BATCH
    )
    for start, end in pairwise(
        np.flatnonzero(np.diff(batch_ids, prepend=-1, append=-1)).tolist()
    ):
        yield from _extend_alignments(pairs[start:end], x_drop)


def _count_steps_to_keep(steps: Sequence[_Step]) -> int:
    """Return how many steps to keep so that every suffix has at least one matched word per edit."""
    matched = best_score = num_to_keep = 0
    for num_steps, (run, edits) in enumerate(steps, 1):
        matched += run[2]
        if matched - edits >= best_score:
            best_score = matched - edits
            num_to_keep = num_steps
    return num_to_keep


def _passage_from_steps(first: _Step, last: _Step) -> Passage:
    ((start, source_start, _), prior_edits), ((pos, source_pos, length), edits) = (
        first,
        last,
    )
    return Passage(
        start, pos + length, source_start, source_pos + length, edits - prior_edits
    )


def _find_maximal_passages(
    runs: Sequence[_Step], words_per_edit: int, min_words: int
) -> list[Passage]:
    """Return the maximal spans of runs that meet the length and identity thresholds."""
    full_span = _passage_from_steps(runs[0], runs[-1])
    if full_span.end - full_span.start < min_words:
        return []
    if full_span.end - full_span.start >= full_span.edits * words_per_edit:
        return [full_span]
    deficits = [
        edits * words_per_edit - start - length for (start, _, length), edits in runs
    ]
    suffix_minima = list(accumulate(reversed(deficits), min))[::-1]
    passages, covered_end = [], 0
    for first in runs:
        (start, _, _), prior_edits = first
        if covered_end == full_span.end or full_span.end - start < min_words:
            break
        last = runs[
            bisect_right(suffix_minima, prior_edits * words_per_edit - start) - 1
        ]
        (pos, _, length), _ = last
        if pos + length - start >= min_words and pos + length > covered_end:
            passages.append(_passage_from_steps(first, last))
            covered_end = pos + length
    return passages


def _bridge_gaps(
    chain: Sequence[Match], words: Sequence[int], source: Sequence[int], max_edits: int
) -> Iterator[list[tuple[Match, int]]]:
    """Yield the chain's matches with cumulative edit counts, split at gaps over `max_edits`."""
    runs = [(chain[0], 0)]
    for match in chain[1:]:
        (pos, source_pos, length), edits = runs[-1]
        gap = (
            words[pos + length : match.start],
            source[source_pos + length : match.source_start],
        )
        gap_edits = edit_distance(*gap, max_edits)
        if gap_edits is None:
            yield runs
            runs = [(match, 0)]
        else:
            runs.append((match, edits + gap_edits))
    yield runs


def _align_text(
    matches: Sequence[Match],
    words: np.ndarray,
    source: np.ndarray,
    words_per_edit: int,
    min_words: int,
) -> Generator[list, list, tuple[list[Passage], list[tuple[int, int, int]]]]:
    """Align one text, as a coroutine that yields chain flanks and receives their extension steps.

    The number of chains per batch doubles each round, even though one chain's result may make a
    later chain in the batch redundant.
    """
    max_edits = min_words // words_per_edit
    all_passages = []
    covered = bytearray(len(words))
    boundary_matches, failed_contexts = [], set()

    def needs_extension(core: Passage, context_key: tuple) -> bool:
        return (
            covered.find(0, core.start, core.end) >= 0
            and context_key not in failed_contexts
        )

    def iter_pending_chains() -> Iterator[tuple]:
        for chain in build_chains(matches):
            for runs in _bridge_gaps(chain, words.data, source.data, max_edits):
                start, end, source_start, source_end, _ = core = _passage_from_steps(
                    runs[0], runs[-1]
                )
                context = words[max(start - min_words, 0) : end + min_words].tobytes()
                context_key = source_start, source_end, min(start, min_words), context
                if needs_extension(core, context_key):
                    yield runs, core, context_key

    pending, batch_size = iter_pending_chains(), 1
    while batch := list(islice(pending, batch_size)):
        pairs, batch_size = [], 2 * batch_size
        for _, (start, end, source_start, source_end, _), _ in batch:
            reversed_prefixes = words[:start][::-1], source[:source_start][::-1]
            pairs += reversed_prefixes, (words[end:], source[source_end:])
        for (runs, core, context_key), (left_steps, right_steps) in zip(
            batch, batched((yield pairs), 2)
        ):
            if not needs_extension(core, context_key):
                continue
            start, end, source_start, source_end, edits = core
            before = [
                ((start - a - n, source_start - b - n, n), -cost)
                for (a, b, n), cost in left_steps
            ]
            after = [
                ((end + a, source_end + b, n), edits + cost)
                for (a, b, n), cost in right_steps
            ]
            trimmed = [
                *before[: _count_steps_to_keep(left_steps)][::-1],
                *runs,
                *after[: _count_steps_to_keep(right_steps)],
            ]
            # Include isolated matches at the ends only if the passage is too short without them.
            passages = _find_maximal_passages(
                trimmed, words_per_edit, min_words
            ) or _find_maximal_passages(
                [*before[::-1], *runs, *after], words_per_edit, min_words
            )
            for passage in passages:
                covered[passage.start : passage.end] = b"\1" * (
                    passage.end - passage.start
                )
            if not passages:
                failed_contexts.add(context_key)
            all_passages += passages
            boundary_matches += trimmed[0][0], trimmed[-1][0]
    return all_passages, boundary_matches


def align(
    requests: Sequence[tuple[Sequence[Match], np.ndarray, np.ndarray]],
    words_per_edit: int,
    min_words: int,
) -> list[tuple[list[Passage], list[tuple[int, int, int]]]]:
    """For each (matches, words, source) request, return the passages along its match chains that
    have at least `words_per_edit` words per edit.

    Chains are bridged and extended across as many consecutive edits as the shortest passage allows.
    Identity is checked afterwards, so the position of edits within a passage doesn't matter. A
    repetitive text matches the same source range many times; identical contexts are tried once.

    The outermost exact matches are also returned, so callers can tell if more context is needed.
    """
    coroutines = [
        _align_text(*request, words_per_edit, min_words) for request in requests
    ]
    results = [None] * len(requests)
    steps_by_request = dict.fromkeys(range(len(requests)))
    while steps_by_request:
        pending = {}
        for index, steps in steps_by_request.items():
            try:
                pending[index] = coroutines[index].send(steps)
            except StopIteration as stop:
                results[index] = stop.value
        pairs = [pair for flanks in pending.values() for pair in flanks]
        extensions = _extend_alignments_in_batches(pairs, min_words // words_per_edit)
        steps_by_request = {
            index: list(islice(extensions, len(flanks)))
            for index, flanks in pending.items()
        }
    return results
