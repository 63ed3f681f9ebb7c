"""Mine (anchor, positive, hard negative) triplets for contrastive training.

Vectors are quantized to integers, so scores are exact and results do not depend on partitioning.
Each task multiplies a block of anchors by a block of candidates, tile by tile, and keeps only a
top-k heap per anchor and score window. The heaps of all tasks are then merged.

The first search finds positives by pairing blocks within each label. The second finds negatives by
pairing anchors with all rows. It uses one window per positive, just below that positive's score,
because higher-scoring candidates are likely to be mislabelled rather than true negatives.
"""

import heapq
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from papertrends.llm import strassen
from papertrends.operators.ranking import top_k
from papertrends.operators.skew import LookupTable
from papertrends.workspace import Staging, save_result

ANCHORS_PER_BLOCK = 4_096
CANDIDATES_PER_BLOCK = 8_192
ANCHORS_PER_TILE, CANDIDATES_PER_TILE = 128, 1_024

_NO_SCORE, _MAX_SCORE = -(2**63), 2**63 - 1
_FOUND = ("anchor_id", "window", "vec_id", "score")


@dataclass(frozen=True)
class MiningConfig:
    """Configuration for triplet mining.

    scale: quantization factor. A component x is quantized to floor(scale * x).
    positives: number of nearest same-label neighbours per anchor, excluding the anchor itself.
    negatives: number of nearest different-label neighbours to select for each positive.
    min_percent, max_percent: bounds on a negative's score, as a percentage of the positive's.
    """

    scale: int = 256
    positives: int = 5
    negatives: int = 3
    min_percent: int = 50
    max_percent: int = 95

    def __post_init__(self):
        if not 0 <= self.min_percent <= self.max_percent <= 100:
            raise ValueError(
                "The bounds of a negative's score must rise from 0 to 100 percent."
            )


def _prepare_embeddings(
    embeddings: DataFrame, is_anchor: Column, scale: int
) -> DataFrame:
    """Return one valid row per `vec_id`, with its `label`, quantized `vector` and `is_anchor`.

    `any_label` is a constant column used as the grouping key when searching across all labels.
    """

    def apply_scale(x: Column) -> Column:
        return x.cast("double") * scale

    fits_int64 = F.forall(
        "embedding", lambda x: F.abs(apply_scale(x)) < float(_MAX_SCORE)
    )
    vector = F.when(
        fits_int64, F.transform("embedding", lambda x: F.floor(apply_scale(x)))
    )
    row = F.struct("label", vector.alias("vector"), is_anchor.alias("is_anchor"))
    valid_rows = embeddings.where(
        F.isnotnull("vec_id") & F.isnotnull("label") & fits_int64
    )
    by_id = valid_rows.groupBy(F.col("vec_id").cast("long").alias("vec_id"))
    return by_id.agg(F.max(row).alias("row")).selectExpr(
        "vec_id", "row.*", "true AS any_label"
    )


def _to_matrix(lists: pa.ChunkedArray) -> np.ndarray:
    lengths = pc.list_value_length(lists).to_numpy()
    matrix = np.zeros((len(lengths), lengths.max(initial=0)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        lists
    ).to_numpy()
    return matrix


def _scores(anchors: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Compute a tile's inner products, using `_NO_SCORE` for those that overflow int64."""
    dim = max(anchors.shape[1], candidates.shape[1])
    left, right = (
        strassen.zero_pad(matrix, len(matrix), dim) for matrix in (anchors, candidates)
    )
    scores = strassen.strassen_multiply(left, np.ascontiguousarray(right.T))
    norms = [np.linalg.norm(matrix.astype(float), axis=1) for matrix in (left, right)]
    if norms[0].max() * norms[1].max() > _MAX_SCORE / 2:
        for row, column in np.argwhere(np.outer(*norms) > _MAX_SCORE / 2):
            if left[row].astype(object) @ right[column].astype(object) != int(
                scores[row, column]
            ):
                scores[row, column] = _NO_SCORE
    return scores


class _TopKHeaps:
    """Min-heaps tracking the top `size` candidates per anchor and score window in a block.

    A window is the score range (floor, ceiling]. Candidates must be offered in ascending id order,
    so that one tying with the minimum of a full heap always loses. That minimum can then become
    the new floor, and most tiles are pruned by checking only their maximum score.
    """

    def __init__(self, floors: np.ndarray, ceilings: np.ndarray, size: int):
        self._floors = floors
        self._ceilings = ceilings
        self._size = size
        self._heaps: dict[tuple[int, int], list[tuple[int, int]]] = defaultdict(list)

    def offer(self, anchor_offset: int, scores: np.ndarray, ids: np.ndarray) -> None:
        for window in range(self._floors.shape[1]):
            anchors = np.arange(anchor_offset, anchor_offset + len(scores))
            remaining = np.where(
                scores <= self._ceilings[anchors, window, None], scores, _NO_SCORE
            )
            while len(anchors):
                best_idx = np.arange(len(anchors)), remaining.argmax(axis=1)
                above_floor = remaining[best_idx] > self._floors[anchors, window]
                entries = (
                    arr[above_floor].tolist()
                    for arr in (anchors, remaining[best_idx], ids[best_idx[1]])
                )
                for anchor, score, vec_id in zip(*entries):
                    self._push(anchor, window, score, vec_id)
                remaining[best_idx] = _NO_SCORE
                anchors, remaining = anchors[above_floor], remaining[above_floor]

    def _push(self, anchor: int, window: int, score: int, vec_id: int) -> None:
        heap = self._heaps[anchor, window]
        (heapq.heappush if len(heap) < self._size else heapq.heapreplace)(
            heap, (score, -vec_id)
        )
        if len(heap) == self._size:
            self._floors[anchor, window] = heap[0][0]

    def entries(self, anchor_ids: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
        for (anchor, window), heap in self._heaps.items():
            yield from (
                (anchor_ids[anchor], window, -negated_id, score)
                for score, negated_id in heap
            )


def _chunk_slices(count: int, chunk_size: int) -> list[slice]:
    return [slice(start, start + chunk_size) for start in range(0, count, chunk_size)]


def _block_top_k(
    anchors: pa.Table, candidates: pa.Table, size: int, same_label: bool
) -> pa.Table:
    tables = anchors, candidates.sort_by("vec_id")
    unique_labels = pc.unique(anchors["label"])
    anchor_ids, candidate_ids = (table["vec_id"].to_numpy() for table in tables)
    left, right = (_to_matrix(table["vector"]) for table in tables)
    anchor_labels, candidate_labels = (
        pc.index_in(t["label"], unique_labels).fill_null(-1).to_numpy() for t in tables
    )
    heaps = _TopKHeaps(
        _to_matrix(anchors["floors"]), _to_matrix(anchors["ceilings"]), size
    )
    tiles = product(
        _chunk_slices(len(left), ANCHORS_PER_TILE),
        _chunk_slices(len(right), CANDIDATES_PER_TILE),
    )
    for rows, columns in tiles:
        scores = _scores(left[rows], right[columns])
        scores[
            (anchor_labels[rows, None] == candidate_labels[columns]) != same_label
        ] = _NO_SCORE
        scores[anchor_ids[rows, None] == candidate_ids[columns]] = _NO_SCORE
        heaps.offer(rows.start, scores, candidate_ids[columns])
    results = np.array(list(heaps.entries(anchor_ids)), np.int64).reshape(
        -1, len(_FOUND)
    )
    return pa.table(dict(zip(_FOUND, results.T)))


def _search_top_k(
    anchors: DataFrame,
    candidates: DataFrame,
    size: int,
    same_label: bool,
    staging: Staging,
) -> DataFrame:
    """Return the top `size` candidates per anchor and score `window`, with their `rank`.

    Windows are defined by each anchor's `floors` and `ceilings`. Rows are hash-partitioned into
    blocks by id, so a label of any size is spread over as many blocks as it needs.
    """
    group_key = F.col("label" if same_label else "any_label").alias("group")
    block_counts = candidates.groupBy(group_key).agg(
        F.expr(
            f"int(ceil(count_if(is_anchor) / {ANCHORS_PER_BLOCK})) AS anchor_blocks"
        ),
        F.expr(f"int(ceil(count(*) / {CANDIDATES_PER_BLOCK})) AS candidate_blocks"),
    )
    block_counts = LookupTable(
        staging.pin(block_counts.where("anchor_blocks > 0")), ["group"]
    )

    def group_by_block_pair(df: DataFrame, partition_col: str, replication_col: str):
        return (
            block_counts.join(df.select("*", group_key), ["vec_id"])
            .withColumn(
                partition_col, F.expr(f"int(pmod(xxhash64(vec_id), {partition_col}s))")
            )
            .withColumn(
                replication_col, F.expr(f"explode(sequence(0, {replication_col}s - 1))")
            )
            .drop("anchor_blocks", "candidate_blocks")
            .groupBy("group", "anchor_block", "candidate_block")
        )

    def search_block_pair(
        anchor_block: pa.Table, candidate_block: pa.Table
    ) -> pa.Table:
        return _block_top_k(anchor_block, candidate_block, size, same_label)

    blocks = group_by_block_pair(anchors, "anchor_block", "candidate_block")
    blocks = blocks.cogroup(
        group_by_block_pair(candidates, "candidate_block", "anchor_block")
    )
    partial_top_k = blocks.applyInArrow(
        search_block_pair, ", ".join(f"{name} long" for name in _FOUND)
    )
    return top_k(
        partial_top_k, ["anchor_id", "window"], [F.desc("score"), "vec_id"], size
    )


def _negative_score_windows(positives: DataFrame, config: MiningConfig) -> DataFrame:
    """Return each anchor's integer score bounds for negatives, one pair per positive by rank."""

    def build_bound_expr(percent: int) -> str:
        return f"CAST(one.score AS decimal(19, 0)) * {percent} / 100"

    ranked = F.expr("sort_array(collect_list(struct(rank, score))) AS ranked")
    return (
        positives.groupBy("anchor_id")
        .agg(ranked)
        .selectExpr(
            "anchor_id AS vec_id",
            f"transform(ranked, one -> bigint(ceil({build_bound_expr(config.min_percent)}) - 1)) AS floors",
            f"transform(ranked, one -> bigint(floor({build_bound_expr(config.max_percent)}))) AS ceilings",
        )
    )


def mine_hard_negatives(
    embeddings: DataFrame, is_anchor: Column, config: MiningConfig = MiningConfig()
) -> DataFrame:
    """Mine triplets from `vec_id`, `embedding` and `label` for the rows matching `is_anchor`.

    Returns `anchor_id`, `positive_id`, the negative's 1-based `rank`, `negative_id`, and both inner
    products with the anchor. Candidates are ranked by descending score, with ties broken by the
    smaller id. Anchors without a positive and positives with no negative in their window are
    omitted.

    Rows are skipped if their id, label or vector is null, or if a component is null, non-finite or
    overflows int64. Pairs whose score overflows int64 are also skipped. Shorter vectors are
    zero-padded. Rows are deduplicated by id, keeping the greatest (label, vector). Other columns
    are ignored, and an empty input produces an empty result.
    """
    with Staging(embeddings.sparkSession) as staging:
        candidates = staging.pin(
            _prepare_embeddings(embeddings, is_anchor, config.scale)
        )
        anchors = staging.pin(candidates.where("is_anchor"))
        full_range = {"floors": F.lit([_NO_SCORE]), "ceilings": F.lit([_MAX_SCORE])}
        positives = _search_top_k(
            anchors.withColumns(full_range), candidates, config.positives, True, staging
        )
        positives = staging.pin(positives)
        anchors = anchors.join(_negative_score_windows(positives, config), "vec_id")
        negatives = _search_top_k(anchors, candidates, config.negatives, False, staging)
        positives_by_window = positives.selectExpr(
            "anchor_id",
            "rank - 1 AS window",
            "vec_id AS positive_id",
            "score AS positive_score",
        )
        triplets = negatives.join(
            positives_by_window, ["anchor_id", "window"]
        ).selectExpr(
            "anchor_id",
            "positive_id",
            "rank",
            "vec_id AS negative_id",
            "positive_score",
            "score AS negative_score",
        )
        return save_result(triplets, "triplets")
