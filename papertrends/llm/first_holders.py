"""Map each repeated seed to its first occurrence without creating a Spark row per occurrence.

Each block of texts deduplicates its seeds locally, then sends one lookup request per distinct seed
to that seed's bucket. A bucket therefore receives at most one entry per seed from each block,
however frequent the seed is. Entries are shuffled as packed messages, one row per block and bucket.
"""

from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import compress, groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from papertrends.llm.batches import Group, map_batches, per_group
from papertrends.llm.seeding import dense_rank_hashes
from papertrends.llm.shared_runs import SOURCE_KEYS, TEXT_KEYS, chosen, hash_text_keys
from papertrends.llm.words import GOLDEN_RATIO
from papertrends.operators.unions import union_by_name
from papertrends.workspace import Staging

BLOCK_SEEDS = 250_000
BUCKET_SEEDS = 500_000

_MESSAGE = "block long, bucket long, packed binary"
_MESSAGES_PER_BATCH = 64
_HEADER_BYTES = 5
# `slot` numbers the seeds that occur more than once in a block, and is 0 for all others. These
# block-local repeats are encoded as responses and passed through a negative bucket id.
_PLACE = dict(zip((*TEXT_KEYS, "start"), ("i8", "i4", "i4")))
_FIRST = dict(zip((*SOURCE_KEYS, "source_start"), _PLACE.values()))
_QUESTION = {**_PLACE, "slot": "i4", "seed": "u8"}
_ANSWER = {**_PLACE, **_FIRST, "slot": "i4", "is_sole": "?"}


def _byte_planes(columns: Iterable[np.ndarray]) -> list[np.ndarray]:
    """Split each column into byte planes, where plane i is a view of byte i of every value."""
    return [
        plane
        for col in columns
        for plane in col.view(np.uint8).reshape(-1, col.itemsize).T
    ]


def _pack_messages(
    entries: Group, kinds: Mapping[str, str], destinations: np.ndarray
) -> Iterator[tuple[int, bytes]]:
    """Serialize each run of consecutive entries with the same destination into one message.

    Entries are stored as byte planes, which compress best. A header bitmap records which planes
    are included, so all-zero planes can be omitted.
    """
    columns = [
        np.ascontiguousarray(entries[name], dtype) for name, dtype in kinds.items()
    ]
    plane_mask = (
        np.hstack(
            _byte_planes(np.bitwise_or.reduce(col, keepdims=True) for col in columns)
        )
        > 0
    )
    plane_mask[0] = True
    header = np.packbits(plane_mask).tobytes().ljust(_HEADER_BYTES, b"\0")
    planes = np.array(list(compress(_byte_planes(columns), plane_mask)))
    for start, end in pairwise(
        np.flatnonzero(np.diff(destinations, prepend=-1, append=-1)).tolist()
    ):
        yield int(destinations[start]), header + planes[:, start:end].copy().tobytes()


def _unpack_messages(
    messages: Iterable[bytes], kinds: Mapping[str, str]
) -> tuple[Group, list[int]]:
    """Deserialize messages, returning the combined entries and the entry count per message."""
    runs, sizes = [], []
    for header, run in groupby(messages, lambda packed: packed[:_HEADER_BYTES]):
        plane_mask = np.unpackbits(np.frombuffer(header, np.uint8))
        shape = np.count_nonzero(plane_mask), -1
        payloads = [
            np.frombuffer(msg, np.uint8, offset=_HEADER_BYTES).reshape(shape)
            for msg in run
        ]
        sizes += [payload.shape[1] for payload in payloads]
        runs.append((plane_mask, np.concatenate(payloads, axis=1)))
    entries = {name: np.zeros(sum(sizes), dtype) for name, dtype in kinds.items()}
    start = 0
    planes = _byte_planes(entries.values())
    for plane_mask, run_planes in runs:
        for plane, values in zip(compress(planes, plane_mask), run_planes, strict=True):
            plane[start : start + len(values)] = values
        start += run_planes.shape[1]
    return entries, sizes


def _find_first_occurrences(entries: Group) -> tuple[np.ndarray, np.ndarray]:
    """Return the dense rank of each entry's seed and the index of the earliest entry per rank."""
    ranks = dense_rank_hashes(entries["seed"])
    candidates, groups = np.arange(len(ranks)), ranks
    first_idx = np.empty(ranks.max(initial=-1) + 1, np.int64)
    for sort_key in (
        entries["doc_id"],
        (entries["checksum"].astype(np.int64) << 32) + entries["start"],
    ):
        values = sort_key[candidates]
        minima = np.full_like(first_idx, np.iinfo(np.int64).max)
        np.minimum.at(minima, groups, values)
        min_idx = np.flatnonzero(values == minima[groups])
        candidates = candidates[min_idx]
        groups = groups[min_idx]
    first_idx[groups] = candidates
    return ranks, first_idx


def _select_repeat_occurrences(
    entries: Group, first_idx: np.ndarray, **extra_cols: np.ndarray
) -> Group:
    """Return each repeat's position, the position of its first occurrence, and `extra_cols`."""
    repeat_idx = np.flatnonzero(first_idx != np.arange(len(first_idx)))
    positions = {name: entries[name] for name in _PLACE}
    return chosen(positions | extra_cols, repeat_idx) | chosen(
        dict(zip(_FIRST, positions.values())), first_idx[repeat_idx]
    )


def _batch_into_blocks(parts: Iterable[Group]) -> Iterator[Group]:
    """Rebatch seeds into blocks without splitting a text. Each text's seeds must be contiguous."""

    def concat_chunks(chunks: list[Group]) -> Group:
        return {
            name: np.concatenate([chunk[name] for chunk in chunks])
            for name in (*_PLACE, "seed")
        }

    buffer, num_buffered = [], 0
    for seeds in parts:
        boundaries = (
            np.flatnonzero(np.diff(seeds["doc_id"]) | np.diff(seeds["checksum"])) + 1
        )
        offset = 0
        while len(
            boundaries := boundaries[
                boundaries > offset + max(BLOCK_SEEDS - num_buffered, 0)
            ]
        ):
            yield concat_chunks([*buffer, chosen(seeds, slice(offset, boundaries[0]))])
            buffer = []
            num_buffered = 0
            offset = boundaries[0]
        buffer.append(chosen(seeds, slice(offset, None)))
        num_buffered += len(seeds["seed"]) - offset
    if num_buffered:
        yield concat_chunks(buffer)


def _build_lookup_requests(entries: Group, block: int, buckets: int) -> pa.RecordBatch:
    entries["seed"] = entries["seed"].view(np.uint64) * GOLDEN_RATIO
    ranks, first_idx = _find_first_occurrences(entries)
    counts = np.bincount(ranks)
    slots = np.cumsum(counts > 1, dtype=np.int32) * (counts > 1)
    requests = chosen(entries, first_idx) | {"slot": slots}
    bucket_ids = ((requests["seed"] >> 32) * np.uint64(buckets) >> 32).view(np.int64)
    repeats = _select_repeat_occurrences(
        entries, first_idx[ranks], slot=slots[ranks], is_sole=(counts == 2)[ranks]
    )
    local_messages = [
        (~block, packed)
        for _, packed in _pack_messages(repeats, _ANSWER, 0 * repeats["slot"])
    ]
    destinations, packed = zip(
        *_pack_messages(requests, _QUESTION, bucket_ids), *local_messages
    )
    return pa.record_batch(
        {"block": [block] * len(packed), "bucket": destinations, "packed": packed}
    )


def _resolve_lookup_requests(messages: Group) -> Iterator[tuple[int, int, bytes]]:
    """Yield responses to each block for its seeds that first occur in another block."""
    blocks = messages["block"].tolist()
    bucket = int(messages["bucket"][0])
    if bucket < 0:
        yield blocks[0], bucket, messages["packed"][0]
        return
    requests, sizes = _unpack_messages(messages["packed"], _QUESTION)
    ranks, first_idx = _find_first_occurrences(requests)
    slots = requests["slot"]
    senders = np.arange(len(sizes)).repeat(sizes)
    occurs_twice = np.bincount(ranks, 1 + (slots > 0)) == 2
    responses = _select_repeat_occurrences(
        requests, first_idx[ranks], slot=slots, is_sole=occurs_twice[ranks], to=senders
    )
    for sender, packed in _pack_messages(responses, _ANSWER, responses["to"]):
        yield blocks[sender], bucket, packed


def exchange(
    rows: DataFrame,
    seeds_of: Callable[[pa.RecordBatch], Group],
    count: int,
    turns: int,
    staging: Staging,
) -> DataFrame:
    """Look up first occurrences and return materialized messages for `anchors` to decode.

    Messages are keyed by `block`, a batch of whole texts. The rows of a text must be contiguous
    within one partition. `seeds_of` extracts the `doc_id`, `checksum`, `start` and `seed` of each
    seed in a batch, and `count` is an upper bound on the total number of seeds. Buckets are
    processed in `turns` passes, so only a fraction of the requests is duplicated on disk at a time.
    """
    num_buckets = count // BUCKET_SEEDS + 1

    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_block = TaskContext.get().partitionId() << 32
        for block, entries in enumerate(
            _batch_into_blocks(map(seeds_of, batches)), first_block
        ):
            yield _build_lookup_requests(entries, block, num_buckets)

    pass_col = F.pmod("bucket", F.lit(turns))
    all_requests = staging.pin(
        map_batches(rows, build_requests, _MESSAGE).withColumn("turn", pass_col), "turn"
    )
    response_dfs = []
    for pass_idx in range(turns):
        requests = all_requests.where(F.col("turn") == pass_idx)
        responses = per_group(
            requests,
            ["bucket"],
            _resolve_lookup_requests,
            _MESSAGE,
            _MESSAGES_PER_BATCH,
        )
        response_dfs.append(staging.pin(responses))
        staging.release(all_requests, turn=pass_idx)
    return union_by_name(response_dfs)


def anchors(messages: Group, with_sole: bool = False) -> Group:
    """Return each repeat of a seed in one block, with the text and start of its first occurrence.

    If `with_sole` is set, also return `is_sole`: whether the seed occurs exactly twice overall.
    """
    is_local = messages["bucket"] < 0
    responses, repeats = (
        _unpack_messages(messages["packed"][mask], _ANSWER)[0]
        for mask in (~is_local, is_local)
    )
    slot_to_response = np.full(
        max(part["slot"].max(initial=0) for part in (responses, repeats)) + 1, -1
    )
    slot_to_response[responses["slot"]] = np.arange(len(responses["slot"]))
    stale_idx = np.flatnonzero(slot_to_response[repeats["slot"]] >= 0)
    for name in *_FIRST, "is_sole":
        repeats[name][stale_idx] = responses[name][
            slot_to_response[repeats["slot"][stale_idx]]
        ]
    is_repeat = np.any(
        [
            repeats[col] != repeats[source_col]
            for col, source_col in zip(_PLACE, _FIRST)
        ],
        axis=0,
    )
    output_cols = [*_PLACE, *_FIRST, "is_sole"] if with_sole else [*_PLACE, *_FIRST]
    return {
        name: np.append(responses[name], repeats[name][is_repeat])
        for name in output_cols
    }


def find_local_anchors(seeds: Group) -> Group:
    """Compute `anchors` without a bucket lookup, for seeds whose occurrences are all in `seeds`."""
    ranks, first_idx = _find_first_occurrences(seeds)
    return _select_repeat_occurrences(seeds, first_idx[ranks])


def pack_anchors_by_text(
    rows: DataFrame, key: str, anchors_of: Callable[[Group], Group], count: int
) -> DataFrame:
    """Group rows by `key` and pack each group's anchors in the message format of `exchange`.

    The block id depends only on the text and on `count`, an upper bound on the number of anchors.
    """
    num_blocks = np.uint64(count // BUCKET_SEEDS + 1)

    def build_messages(group: Group) -> Iterator[tuple[int, int, bytes]]:
        group_anchors = anchors_of(group)
        block_ids = (hash_text_keys(group_anchors, TEXT_KEYS) % num_blocks).view(
            np.int64
        )
        order = np.argsort(block_ids, kind="stable")
        zeros = np.zeros(len(block_ids), bool)
        responses = chosen(group_anchors, order) | {"slot": zeros, "is_sole": zeros}
        return (
            (block, 0, packed)
            for block, packed in _pack_messages(responses, _ANSWER, block_ids[order])
        )

    return per_group(rows, [key], build_messages, _MESSAGE, _MESSAGES_PER_BATCH)
