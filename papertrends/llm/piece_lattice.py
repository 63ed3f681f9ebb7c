"""Tokenizes a batch of text segments using suffix-array matching followed by edge relaxation."""

import math
from itertools import pairwise

import numpy as np
import pandas as pd

from papertrends.llm.batches import Ragged
from papertrends.llm.piece_model import Algorithm, PieceKind, PieceModel

MAX_CACHED_PAIRS = 500_000

_SCALAR_EDGE_THRESHOLD = 64
_SYMBOL_UPPER_BOUND = 0x110001


def suffix_array(symbols: np.ndarray, depth: int) -> np.ndarray:
    """Return suffix start positions, sorted by at least the first `depth` symbols of each suffix.

    As in prefix doubling, each pass packs as many ranks from the previous pass as fit into one key.
    """
    ranks = (np.cumsum(np.bincount(symbols) > 0))[symbols]
    sorted_depth = 1
    while True:
        rank_bits = int(ranks.max()).bit_length()
        ranks_per_key = min(63 // rank_bits, math.ceil(depth / sorted_depth))
        keys = ranks.copy()
        for i in range(1, ranks_per_key):
            shifted_ranks = ranks[i * sorted_depth :]
            keys <<= rank_bits
            keys[: len(shifted_ranks)] |= shifted_ranks
        order = np.argsort(keys)
        sorted_depth *= ranks_per_key
        if sorted_depth >= depth:
            return order
        ranks[order] = np.cumsum(np.diff(keys[order], prepend=-1) != 0)


class _PairCompatibility(dict):
    """Caches whether BPE preserves a pair of adjacent pieces, keyed by `left * len(pieces) + right`."""

    def __init__(self, pieces: list[str], scores: tuple[float, ...]):
        self._pieces = pieces
        self._scores = {piece: score for piece, score in zip(pieces, scores) if piece}

    def __missing__(self, key: int) -> bool:
        if len(self) >= MAX_CACHED_PAIRS:
            self.clear()
        left, right = divmod(key, len(self._pieces))
        self[key] = is_compatible = self._stay_apart(
            self._pieces[left], self._pieces[right]
        )
        return is_compatible

    def _stay_apart(self, left: str, right: str) -> bool:
        get_score, neg_inf = self._scores.get, -math.inf
        tokens = list(left + right)
        scores = [get_score(a + b, neg_inf) for a, b in pairwise(tokens)]
        while scores and (best_score := max(scores)) > neg_inf:
            i = scores.index(best_score)
            tokens[i] += tokens.pop(i + 1)
            del scores[i]
            if i > 0:
                scores[i - 1] = get_score(tokens[i - 1] + tokens[i], neg_inf)
            if i < len(scores):
                scores[i] = get_score(tokens[i] + tokens[i + 1], neg_inf)
        return tokens == ([left, right] if left else [right])

    def of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left.astype(np.int64) * len(self._pieces) + right
        codes, lookup_keys = (
            pd.factorize(keys)
            if len(keys) > _SCALAR_EDGE_THRESHOLD
            else (slice(None), keys)
        )
        return np.fromiter(
            map(self.__getitem__, lookup_keys.tolist()), bool, len(lookup_keys)
        )[codes]


class Lattice:
    """Finds the best path through a graph whose nodes are text positions and edges are piece matches.

    For a unigram model this is the highest-scoring path. For a BPE model it is the unique path on
    which merging preserves every adjacent pair of pieces (Berglund and van der Merwe,
    "Formalizing BPE tokenization", NCMA 2023), which equals the standard BPE tokenization.
    """

    def __init__(self, model: PieceModel):
        pieces = [
            p if kind == PieceKind.NORMAL else ""
            for p, kind in zip(model.pieces, model.kinds)
        ]
        self.unknown = model.kinds.index(PieceKind.UNKNOWN)
        self._lengths = np.array([max(len(piece), 1) for piece in pieces], np.int32)
        self._scores = np.array(model.scores)
        is_bpe = model.algorithm == Algorithm.BPE
        self._neighbours = _PairCompatibility(pieces, model.scores) if is_bpe else None

        # Symbols are code points plus one, reserving 0 as the segment separator.
        texts = np.array(pieces)
        self._ids = np.argsort(texts)[pieces.count("") :].astype(np.int32)
        self._width = int(self._lengths.max())
        symbols = texts[self._ids].view(np.uint32).reshape(-1, self._width) + 1
        length_mask = np.arange(self._width) < self._lengths[self._ids, None]
        self._lowest, self._highest = (
            np.where(length_mask, symbols, pad_value).view(texts.dtype).ravel()
            for pad_value in (0, _SYMBOL_UPPER_BOUND)
        )

    def _edges(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the preceding position and the piece id of every piece match."""
        suffixes = suffix_array(symbols, self._width)
        padded = np.pad(symbols, (0, self._width))
        prefixes = np.ndarray(
            len(symbols), self._lowest.dtype, padded, strides=padded.strides
        )
        starts = np.searchsorted(prefixes, self._lowest, "left", suffixes)
        counts = np.searchsorted(prefixes, self._highest, "right", suffixes) - starts
        ranks = np.arange(counts.sum()) + np.repeat(
            starts - np.cumsum(counts) + counts, counts
        )
        return suffixes.astype(np.int32)[ranks] - 1, np.repeat(self._ids, counts)

    def _relax(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return the last piece id on the best path to each symbol, vectorised across segments."""
        sources, piece_ids = self._edges(symbols)
        positions = positions.astype(np.min_scalar_type(positions.max()))
        end_positions = positions[sources + self._lengths[piece_ids]]
        order = np.argsort(end_positions, kind="stable")
        sources = sources[order]
        piece_ids = piece_ids[order]
        best_ids = np.full(len(symbols), self.unknown, np.int32)
        best_scores = np.zeros(len(symbols))
        for start, end in pairwise(np.cumsum(np.bincount(end_positions)).tolist()):
            step_sources = sources[start:end]
            step_ids = piece_ids[start:end]
            targets = step_sources + self._lengths[step_ids]
            if self._neighbours is not None:
                is_best = self._neighbours.of(best_ids[step_sources], step_ids)
            else:
                path_scores = best_scores[step_sources] + self._scores[step_ids]
                best_scores[targets] = -np.inf
                np.maximum.at(best_scores, targets, path_scores)
                is_best = path_scores == best_scores[targets]
            best_ids[targets[is_best]] = step_ids[is_best]
        return best_ids

    def cut(self, segments: Ragged) -> np.ndarray:
        """Return the id of the piece ending at each code point, or -1 where no piece ends."""
        symbols = np.insert(segments.values + 1, segments.offsets[:-1], 0)
        delimited = Ragged(symbols, segments.offsets + np.arange(len(segments) + 1))
        best_ids = self._relax(symbols, delimited.positions)
        path_ids = np.full(len(symbols), -1, np.int32)
        ends = delimited.offsets[1:] - 1
        while len(ends := ends[symbols[ends] != 0]):
            path_ids[ends] = best_ids[ends]
            ends = ends - self._lengths[best_ids[ends]]
        return path_ids[symbols != 0]
