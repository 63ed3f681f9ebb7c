"""A hashed maximum-entropy language model with a class-factored softmax, on numpy batches.

See Mikolov et al., "Strategies for training large scale neural network language models" (ASRU
2011). Tokens are binned into classes by frequency, and

    P(token | history) = P(class | history) P(token | class, history).

The first factor is a softmax over hashed features of the history. The second is a hierarchical
softmax over a binary tree of the class's tokens, with weights hashed on history and tree node.
Tokens too rare for the lexicon share a class, and their paths within it come from a lookup table.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache, reduce
from operator import iadd
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from papertrends.llm.batches import Ragged, matrix_to_ragged
from papertrends.llm.words import encode_words, mix64

# Token lags for each feature: the bigram, the trigram and two skip-grams.
CONTEXTS = ((1,), (1, 2), (2,), (3,))
END_OF_TEXT = 1

# Memory latency is the main cost, so the nodes of this many levels are hashed as one subtree (a
# *branch*), whose weights for a given history are contiguous and fit in one CPU cache line.
BRANCH_LEVELS = 4

# Sized so that the cache lines a batch touches in one table stay cached until fully used.
CLASS_BATCH_TOKENS = 1 << 11
NODE_BATCH_TOKENS = 1 << 12

_SLOTS_PER_BRANCH = 1 << BRANCH_LEVELS
_CACHE_LINE_BYTES = 64
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


def coded_tokens(texts: pa.Array) -> tuple[Ragged, np.ndarray]:
    """Encode ASCII-lowercased texts with `encode_words` and append an end-of-text token to each."""
    words, hashes = encode_words(pc.ascii_lower(texts))
    codes = np.insert(words.values, words.offsets[1:], len(hashes))
    hashes = np.append(hashes.view(np.int64), END_OF_TEXT)
    return Ragged(codes, words.offsets + np.arange(len(words) + 1)), hashes


@dataclass(frozen=True)
class Lexicon:
    """Frequent tokens sorted by hash, with their counts, output indices and each output's mass.

    A token's output index is its frequency rank. An extra output covers all rare and unknown tokens.
    """

    hashes: np.ndarray
    counts: np.ndarray
    outputs: np.ndarray
    masses: np.ndarray

    @classmethod
    def build(
        cls, hashes: np.ndarray, counts: np.ndarray, total_mass: int
    ) -> "Lexicon":
        """Build an add-one smoothed lexicon. The last output gets the remainder of `total_mass`."""
        rank_order = np.lexsort((hashes, -counts))
        outputs = np.argsort(rank_order).astype(np.int32)
        masses = np.append(counts[rank_order] + 1, total_mass - (counts + 1).sum())
        hash_order = np.argsort(hashes)
        return cls(hashes[hash_order], counts[hash_order], outputs[hash_order], masses)

    def look_up(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's count (0 if it is not in the lexicon) and output index."""
        order = np.argsort(hashes)
        sorted_hashes = hashes[order]
        positions = np.searchsorted(self.hashes, sorted_hashes)
        positions = positions[positions < len(self.hashes)]
        hits = np.flatnonzero(self.hashes[positions] == sorted_hashes[: len(positions)])
        matched, positions = order[hits], positions[hits]
        counts = np.zeros(len(hashes), int)
        outputs = np.full(len(hashes), self.masses.size - 1)
        counts[matched], outputs[matched] = (
            self.counts[positions],
            self.outputs[positions],
        )
        return counts, outputs


class NodeDecisions(NamedTuple):
    """Binary decisions for a batch of `tokens`, each within one branch, with one row per level.

    `salts` are the branch hashes and `seats` the node slots within a branch. `shares` are the
    unigram probabilities of the right child, and `go_up` marks where it is taken. Paths that have
    reached a leaf are padded with left steps whose share is zero, which affect neither the token's
    probability nor any weight.
    """

    tokens: np.ndarray | slice
    salts: np.ndarray
    seats: np.ndarray
    shares: np.ndarray
    go_up: np.ndarray


def _batch_slices(count: int, size: int) -> Iterator[slice]:
    return (slice(start, min(start + size, count)) for start in range(0, count, size))


def _salts(branch_ids: np.ndarray) -> np.ndarray:
    return mix64(branch_ids).astype(np.uint32)


class _Branches(NamedTuple):
    """The branches rooted at one depth, with their `salts` and per-node `shares`.

    For each output, `exits` packs its branch index followed by one bit per decision in the branch.
    """

    exits: np.ndarray
    salts: np.ndarray
    shares: np.ndarray


class BisectionTree:
    """Binary trees that bisect each range between consecutive `bounds` down to single outputs.

    A branch is identified by the split index of its root node. Everything that depends only on the
    output is precomputed, so traversal takes just a few lookups per branch.
    """

    def __init__(self, cumulative_mass: np.ndarray, bounds: np.ndarray):
        size = len(cumulative_mass)
        starts, ends = bounds[:-1], bounds[1:]
        self.depths = np.zeros(size, np.int8)
        self._tiers: list[_Branches] = []
        depth = 0
        while len(splittable := np.flatnonzero(ends - starts > 1)):
            starts, ends = starts[splittable], ends[splittable]
            splits, end_mass = (starts + ends) >> 1, cumulative_mass[ends]
            if depth % BRANCH_LEVELS == 0:
                branches = np.arange(len(splits))
                slots = np.ones(len(splits), int)
                code_deltas = np.zeros(size, np.int32)
                right_probs = np.zeros((len(splits), _SLOTS_PER_BRANCH), np.float32)
                code_deltas[starts[1:]] = _SLOTS_PER_BRANCH
                self._tiers.append(_Branches(code_deltas, _salts(splits), right_probs))
            else:
                branches = branches[splittable // 2]
                slots = 2 * slots[splittable // 2] + splittable % 2
            right_probs[branches, slots] = (end_mass - cumulative_mass[splits]) / (
                end_mass - cumulative_mass[starts]
            )
            level_bit = _SLOTS_PER_BRANCH >> (depth % BRANCH_LEVELS + 1)
            code_deltas[splits] += level_bit
            code_deltas[ends] -= level_bit
            starts, ends = (
                np.ravel(pair, order="F") for pair in ((starts, splits), (splits, ends))
            )
            depth += 1
            self.depths[starts] = depth
        for tier in self._tiers:
            tier.exits.cumsum(out=tier.exits)
        widths = np.diff(bounds)
        relative_positions = (
            np.arange(size - 1) - np.repeat(bounds[:-1], widths)
        ) / np.repeat(widths, widths)
        self._ranks = np.uint16(
            (depth - self.depths[:-1] + relative_positions) * ((1 << 16) // (depth + 1))
        )

    def deepest_first(self, targets: np.ndarray) -> np.ndarray:
        """Return indices that sort targets by descending depth, so active tokens form a prefix.

        Targets of equal depth are ordered by branch, since they often share its weights.
        """
        return np.argsort(self._ranks.take(targets), kind="stable")

    def forks(self, targets: np.ndarray) -> Iterator[NodeDecisions]:
        """Yield decision batches for the paths to `targets`, which must be sorted `deepest_first`."""
        depths = self.depths.take(targets)
        shifts = np.arange(BRANCH_LEVELS, -1, -1)[:, None]
        for tier_index, tier in enumerate(self._tiers):
            root_depth = tier_index * BRANCH_LEVELS
            for batch in _batch_slices(
                np.count_nonzero(depths > root_depth), NODE_BATCH_TOKENS
            ):
                path_codes = tier.exits.take(targets[batch]).astype(np.intp)
                path_bits = path_codes & (_SLOTS_PER_BRANCH - 1)
                path_nodes = (path_bits | _SLOTS_PER_BRANCH) >> shifts[
                    : depths[batch.start] - root_depth + 1
                ]
                salts = tier.salts.take(path_codes >> BRANCH_LEVELS)
                slots = path_nodes[:-1]
                right_probs = tier.shares.take(
                    path_codes - path_bits + slots, mode="wrap"
                )
                yield NodeDecisions(
                    batch, salts, slots, right_probs, path_nodes[1:].astype(np.int8) & 1
                )


def pack_paths(masses: np.ndarray, group_starts: Sequence[int] = (0,)) -> list[bytes]:
    """Serialize each token's path within its group as the right-child probability at each node.

    The probability is negated where the path takes the left child.
    """
    bounds = np.append(group_starts, len(masses))
    tree = BisectionTree(np.append(0.0, np.cumsum(masses)), bounds)
    path_probs = np.zeros((len(masses), tree.depths.max()), np.float32)
    current_depths = np.zeros(len(masses), int)
    for decisions in _traverse_from_root(tree, np.arange(len(masses))):
        levels = (
            current_depths[decisions.tokens] + np.arange(len(decisions.seats))[:, None]
        )
        path_probs[decisions.tokens, levels] = np.where(
            decisions.go_up, decisions.shares, -decisions.shares
        )
        current_depths[decisions.tokens] += BRANCH_LEVELS
    return (
        matrix_to_ragged(path_probs)
        .where(path_probs.ravel() != 0)
        .to_binary()
        .to_pylist()
    )


def _traverse_from_root(
    tree: BisectionTree, targets: np.ndarray
) -> Iterator[NodeDecisions]:
    order = tree.deepest_first(targets)
    return (
        decisions._replace(tokens=order[decisions.tokens])
        for decisions in tree.forks(targets[order])
    )


@lru_cache(maxsize=1)
def _build_group_tree(packed_masses: bytes) -> BisectionTree:
    """Build the tree over rare-token groups. Cached because all batches of a task share it."""
    masses = np.frombuffer(packed_masses, np.int64)
    return BisectionTree(np.append(0.0, np.cumsum(masses)), np.array([0, len(masses)]))


def rare_token_decisions(
    group_masses: np.ndarray, group_ids: np.ndarray, paths: pa.Array
) -> Iterator[NodeDecisions]:
    """Yield the decisions from the rare-token class to each token's group, then along its path."""
    yield from _traverse_from_root(
        _build_group_tree(np.int64(group_masses).tobytes()), group_ids
    )
    packed = Ragged.of_bytes(paths)
    path_probs = Ragged(packed.values.view(np.float32), packed.offsets // 4)
    node_ids = np.ones(len(group_ids), int)
    lengths = path_probs.lengths
    for root_depth in range(0, lengths.max(initial=0), BRANCH_LEVELS):
        active_tokens = np.flatnonzero(lengths > root_depth)
        for batch in _batch_slices(len(active_tokens), NODE_BATCH_TOKENS):
            tokens = active_tokens[batch]
            levels = np.arange(
                root_depth, min(root_depth + BRANCH_LEVELS, lengths[tokens].max())
            )[:, None]
            signed_probs = path_probs.values.take(
                path_probs.offsets[tokens] + levels, mode="clip"
            )
            signed_probs *= levels < lengths[tokens]
            go_right = signed_probs > 0
            path_nodes = np.ones((len(levels) + 1, len(tokens)), np.intp)
            for level, is_right in enumerate(go_right):
                path_nodes[level + 1] = 2 * path_nodes[level] + is_right
            salts = _salts(node_ids[tokens] * len(group_masses) + group_ids[tokens])
            yield NodeDecisions(
                tokens, salts, path_nodes[:-1], abs(signed_probs), go_right
            )
            node_ids[tokens] = (node_ids[tokens] - 1) * _SLOTS_PER_BRANCH + path_nodes[
                -1
            ]


def context_hashes(tokens: Ragged) -> np.ndarray:
    """Compute a 32-bit hash of each token's history for each of the `CONTEXTS`."""
    hashes = tokens.values.view(np.uint64)
    lengths = tokens.lengths
    lagged = {}
    for lag in set().union(*CONTEXTS):
        lagged[lag] = np.empty_like(hashes)
        np.multiply(hashes[:-lag], 2 * lag + 1, out=lagged[lag][lag:])
        for position in range(lag):
            lagged[lag][tokens.offsets[:-1][lengths > position] + position] = 0
    contexts = np.empty((len(CONTEXTS), len(hashes)), np.uint32)
    for row, lags in zip(contexts, CONTEXTS):
        np.right_shift(
            reduce(np.add, map(lagged.get, lags)), 32, out=row, casting="unsafe"
        )
    return contexts


def _table_indices(features: np.ndarray, size: int) -> np.ndarray:
    """Hash 32-bit features to table indices, using just a shift if `size` is a power of two."""
    mixed = features * _HASH_MULTIPLIER
    if size.bit_count() > 1:
        return np.multiply(mixed, size, dtype=np.int64) >> 32
    mixed >>= 33 - size.bit_length()
    return mixed.astype(np.intp)


def _evaluate_nodes(
    tables: np.ndarray, contexts: np.ndarray, decision_batches: Iterable[NodeDecisions]
) -> Iterator[tuple]:
    """Yield each batch's decisions, table indices, logits, right-child odds and normalizers.

    Tables are read one at a time, so only a branch's first level incurs a cache miss.
    """
    weights = tables.reshape(len(tables), -1)
    for decisions in decision_batches:
        indices = _table_indices(
            contexts[:, decisions.tokens] ^ decisions.salts, weights.shape[1]
        )
        terms = (
            table.take(idx ^ decisions.seats, mode="wrap")
            for table, idx in zip(weights, indices)
        )
        logits = reduce(iadd, terms)
        odds = decisions.shares * np.exp(logits)
        yield decisions, indices, logits, odds, 1 - decisions.shares + odds


def node_gains(
    tables: np.ndarray, contexts: np.ndarray, decision_batches: Iterable[NodeDecisions]
) -> np.ndarray:
    """Return the log10 likelihood ratio of each token's decisions, in context versus unigram."""
    gains = np.zeros(contexts.shape[1])
    for decisions, _, logits, _, normalizers in _evaluate_nodes(
        tables, contexts, decision_batches
    ):
        gains[decisions.tokens] += (logits * decisions.go_up - np.log(normalizers)).sum(
            axis=0, dtype=float
        )
    return gains / np.log(10)


def accumulate_node_gradients(
    sums: np.ndarray,
    tables: np.ndarray,
    contexts: np.ndarray,
    decision_batches: Iterable[NodeDecisions],
) -> None:
    """Accumulate gradients and curvatures for tree-node weights, as in `add_class_slopes`."""
    for decisions, indices, _, odds, normalizers in _evaluate_nodes(
        tables, contexts, decision_batches
    ):
        probs = odds / normalizers
        error = decisions.go_up - probs
        derivatives = _pack_derivatives(
            error, (error**2 + probs * (1 - probs)) / 2
        ).ravel()
        for table, idx in zip(sums.reshape(len(sums), -1), indices):
            np.add.at(table, (idx ^ decisions.seats).ravel(), derivatives)


def _pack_derivatives(gradients: np.ndarray, curvatures: np.ndarray) -> np.ndarray:
    derivatives = np.empty(gradients.shape, np.complex64)
    derivatives.real, derivatives.imag = gradients, curvatures
    return derivatives


@dataclass(frozen=True)
class _ClassChoices:
    """Class softmax terms for a batch of tokens. `odds` are the unigram priors times exp(logit)."""

    tokens: slice
    active_rows: np.ndarray
    targets: np.ndarray
    logits: np.ndarray
    odds: np.ndarray


def _class_bounds(cumulative_mass: np.ndarray, classes: int) -> np.ndarray:
    """Compute boundaries that give each successive class an equal share of the remaining mass.

    The last class is reserved for rare tokens.
    """
    bounds, frequent_mass = [0], cumulative_mass[-2]
    for remaining_classes in range(classes - 1, 0, -1):
        assigned_mass = cumulative_mass[bounds[-1]]
        bounds.append(
            np.searchsorted(
                cumulative_mass,
                assigned_mass + (frequent_mass - assigned_mass) / remaining_classes,
            )
        )
    return np.array([*bounds, len(cumulative_mass) - 1])


class ClassTree:
    """The classes of a lexicon's outputs, with their unigram priors and within-class trees."""

    def __init__(self, masses: np.ndarray, classes: int):
        cumulative_mass = np.append(0.0, np.cumsum(masses))
        bounds = _class_bounds(cumulative_mass, classes)
        self.priors = np.float32(np.diff(cumulative_mass[bounds]) / cumulative_mass[-1])
        class_ids = np.arange(classes, dtype=np.min_scalar_type(classes))
        self.class_of = np.repeat(class_ids, np.diff(bounds))
        self.halvings = BisectionTree(cumulative_mass, bounds)


@lru_cache(maxsize=1)
def shared_tree(packed_masses: bytes, classes: int) -> ClassTree:
    """Build the `ClassTree` for a lexicon's masses. Cached because all batches of a task share it."""
    return ClassTree(np.frombuffer(packed_masses, np.int64), classes)


def _gather_rows(table: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Return `table[rows]`, prefetching one element per cache line so that cache misses overlap."""
    width = table.shape[1]
    for column in range(0, width, _CACHE_LINE_BYTES // table.itemsize):
        table.ravel()[column:].take(rows * width, mode="wrap")
    return table.take(rows, axis=0, mode="wrap")


def _class_choices(
    tables: np.ndarray, tree: ClassTree, contexts: np.ndarray, outputs: np.ndarray
) -> Iterator[_ClassChoices]:
    _, table_size, width = tables.shape
    class_ids = tree.class_of.take(outputs)
    priors = np.tile(tree.priors, (CLASS_BATCH_TOKENS, 1))
    row_starts = np.arange(CLASS_BATCH_TOKENS) * width
    for batch in _batch_slices(len(outputs), CLASS_BATCH_TOKENS):
        rows = _table_indices(contexts[:, batch], table_size)
        logits = reduce(iadd, map(_gather_rows, tables, rows))
        odds = np.exp(logits)
        odds *= priors[: len(odds)]
        yield _ClassChoices(
            batch, rows, row_starts[: len(odds)] + class_ids[batch], logits, odds
        )


def _word_choices(tree: ClassTree, contexts: np.ndarray, outputs: np.ndarray) -> tuple:
    """Sort tokens deepest first and return the order, their contexts and within-class decisions."""
    order = tree.halvings.deepest_first(outputs)
    sorted_contexts = contexts.take(order, axis=1, mode="wrap")
    return order, sorted_contexts, tree.halvings.forks(outputs.take(order, mode="wrap"))


def context_gains(
    weights: Sequence[np.ndarray], tree: ClassTree, tokens: Ragged, outputs: np.ndarray
) -> np.ndarray:
    """Return the log10 likelihood ratio of each token's output, in context versus unigram.

    `weights` is indexed by factor, context, hashed feature and class. Tree nodes use single entries.
    """
    contexts = context_hashes(tokens)
    gains = np.empty(len(outputs))
    for batch in _class_choices(weights[0], tree, contexts, outputs):
        class_gains = batch.logits.take(batch.targets) - np.log(
            np.einsum("ij->i", batch.odds)
        )
        gains[batch.tokens] = class_gains / np.log(10)
    order, sorted_contexts, decision_batches = _word_choices(tree, contexts, outputs)
    gains[order] += node_gains(weights[1], sorted_contexts, decision_batches)
    return gains


def _scatter_add_rows(
    table: np.ndarray, rows: np.ndarray, values: np.ndarray, scratch: np.ndarray
) -> None:
    """Apply `table[rows] += values`, accumulating over duplicate row indices.

    `scratch` needs one entry per table row. The last update to each row is applied as a whole row,
    which is much faster; the others are added element by element.
    """
    positions = np.arange(len(rows), dtype=scratch.dtype)
    width = table.shape[1]
    scratch.put(rows, positions)
    duplicates = np.flatnonzero(scratch.take(rows) != positions)
    updated_rows = _gather_rows(table, rows)
    updated_rows += values
    row_dtype = np.dtype((np.void, table.strides[0]))
    table.view(row_dtype).put(rows, updated_rows.view(row_dtype))
    flat_indices = (rows[duplicates] * width)[:, None] + np.arange(width)
    np.add.at(
        table.ravel(), flat_indices.ravel(), values.take(duplicates, axis=0).ravel()
    )


def add_class_slopes(
    sums: np.ndarray,
    tables: np.ndarray,
    tree: ClassTree,
    contexts: np.ndarray,
    outputs: np.ndarray,
) -> None:
    """Accumulate each class weight's gradient and curvature into `sums`.

    The two are packed into one complex number so that a single write updates both.
    """
    scratch = np.empty(tables.shape[1], np.min_scalar_type(CLASS_BATCH_TOKENS))
    for batch in _class_choices(tables, tree, contexts, outputs):
        probs = batch.odds / np.einsum("ij->i", batch.odds)[:, None]
        derivatives = _pack_derivatives(-probs, probs / 2)
        derivatives.ravel()[batch.targets] += 1 + 0.5j
        for table, rows in zip(sums, batch.active_rows):
            _scatter_add_rows(table, rows, derivatives, scratch)


def add_word_slopes(
    sums: np.ndarray,
    tables: np.ndarray,
    tree: ClassTree,
    contexts: np.ndarray,
    outputs: np.ndarray,
) -> None:
    """Accumulate gradients and curvatures for within-class weights, as in `add_class_slopes`."""
    _, sorted_contexts, decision_batches = _word_choices(tree, contexts, outputs)
    accumulate_node_gradients(sums, tables, sorted_contexts, decision_batches)
