"""SentencePiece encoding and decoding of a text column, without a shuffle.

Each task splits its batch at boundaries that no piece can span, then tokenizes the distinct
segments with a single `Lattice`. Token ids match those of the SentencePiece library.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from papertrends.llm.batches import BATCH_BYTES, Ragged, batch_udf, record, iter_slices
from papertrends.llm.corpus import text_or_empty, with_struct_fields
from papertrends.llm.piece_lattice import Lattice
from papertrends.llm.piece_model import SPACE_MARK, PieceKind, PieceModel

LATTICE_BYTES = 1 << 17
UNKNOWN_TEXT = " ⁇ "


def _is_utf8_start_byte(data: np.ndarray) -> np.ndarray:
    return data & 0xC0 != 0x80


class Encoder:
    """Encodes Arrow strings as lists of token ids."""

    def __init__(self, model: PieceModel):
        self._adds_prefix = model.adds_prefix
        self._lattice = Lattice(model)
        self._byte_ids = np.zeros(256, np.int32)
        self._is_break = np.tile(_is_utf8_start_byte(np.arange(256)), (256, 1))
        piece_byte_pairs = set()
        for piece_id, (piece, kind) in enumerate(zip(model.pieces, model.kinds)):
            if kind == PieceKind.BYTE:
                self._byte_ids[int(piece[1:-1], 16)] = piece_id
            elif kind == PieceKind.NORMAL:
                piece_byte_pairs.update(pairwise(piece.encode()))
        for pair in piece_byte_pairs:
            self._is_break[pair] = False

    def _encode_segments(self, segments: pa.Array) -> pa.Array:
        """Encode segments, using byte fallback for out-of-vocabulary characters."""
        data = Ragged.of_bytes(segments)
        is_char_start = _is_utf8_start_byte(data.values)
        code_points = np.frombuffer(
            data.values.tobytes().decode().encode("utf-32-le"), np.uint32
        )
        piece_ids = self._lattice.cut(
            data.where(is_char_start).with_values(code_points)
        )
        piece_ids = piece_ids[np.cumsum(is_char_start) - 1]
        is_unknown = piece_ids == self._lattice.unknown
        ids = data.with_values(
            np.where(is_unknown, self._byte_ids[data.values], piece_ids)
        )
        return ids.where(is_unknown | is_char_start & (piece_ids >= 0)).to_lists()

    def __call__(self, texts: pa.Array) -> pa.Array:
        texts = pc.replace_substring(texts, SPACE_MARK, " ")
        if self._adds_prefix:
            texts = pc.binary_join_element_wise(
                pc.if_else(pc.equal(texts, ""), "", " "), texts, ""
            )
        data = Ragged.of_bytes(texts)
        if not len(data.values):
            return data.with_values(np.empty(0, np.int32)).to_lists()
        is_break = np.ones(len(data.values) + 1, bool)
        is_break[1:-1] = self._is_break[data.values[:-1], data.values[1:]]
        is_break[data.offsets] = True
        boundaries = np.flatnonzero(is_break)
        segments = Ragged(data.values, boundaries).to_binary().dictionary_encode()
        encoded_slices = map(
            self._encode_segments, iter_slices(segments.dictionary, LATTICE_BYTES)
        )
        ids = pa.concat_arrays(list(encoded_slices)).take(segments.indices)
        offsets = ids.offsets.take(np.searchsorted(boundaries, data.offsets))
        return pa.ListArray.from_arrays(offsets, ids.values)


class Decoder:
    """Decodes lists of token ids into Arrow strings."""

    def __init__(self, model: PieceModel):
        def to_bytes(piece: str, kind: int) -> bytes:
            if kind == PieceKind.BYTE:
                return bytes([int(piece[1:-1], 16)])
            return (
                {PieceKind.NORMAL: piece, PieceKind.UNKNOWN: UNKNOWN_TEXT}
                .get(kind, "")
                .encode()
            )

        # A text's first piece uses the second half of the lookup table, which omits the dummy prefix.
        prefix = " " if model.adds_prefix else ""
        unprefixed = [piece.removeprefix(prefix) for piece in model.pieces]
        self._surfaces = pa.array(
            map(to_bytes, [*model.pieces, *unprefixed], model.kinds * 2)
        )
        self._is_visible = np.array(model.kinds) != PieceKind.CONTROL
        self._unknown = model.kinds.index(PieceKind.UNKNOWN)

    def _decode(self, id_lists: pa.Array) -> pa.Array:
        vocab_size = len(self._is_visible)
        offsets = np.append(
            0, np.cumsum(pc.list_value_length(id_lists).fill_null(0).to_numpy())
        )
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        ids = np.where((ids >= 0) & (ids < vocab_size), ids, self._unknown)
        visible_indices = np.append(np.flatnonzero(self._is_visible[ids]), len(ids))
        first_visible = visible_indices[np.searchsorted(visible_indices, offsets[:-1])]
        ids[first_visible[first_visible < offsets[1:]]] += vocab_size
        surfaces = Ragged.of_bytes(self._surfaces.take(ids))
        texts = Ragged(surfaces.values, surfaces.offsets[offsets]).to_binary()
        return pa.array(
            [text.decode(errors="replace") for text in texts.to_pylist()], pa.string()
        )

    def __call__(self, id_lists: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            list(map(self._decode, iter_slices(id_lists, LATTICE_BYTES)))
        )


def encode(documents: DataFrame, model: PieceModel) -> DataFrame:
    """Add `token_ids`, `n_tokens` and `round_trip` (whether the ids decode to the input text).

    The round trip fails only if the text contains the space marker U+2581, which decodes to a space.
    Null or empty text has no tokens. Texts are never truncated, and duplicate rows get the same
    ids. Ties between merge scores go to the leftmost merge. Invalid UTF-8 is read as U+FFFD.
    """
    broadcast_model = documents.sparkSession.sparkContext.broadcast(vars(model))

    def encode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        local_model = PieceModel(**broadcast_model.value)
        encoder = Encoder(local_model)
        decoder = Decoder(local_model)
        for batch in batches:
            for texts in iter_slices(batch, BATCH_BYTES):
                ids = encoder(texts)
                yield record(
                    token_ids=ids,
                    n_tokens=pc.list_value_length(ids).cast(pa.int64()),
                    round_trip=pc.equal(decoder(ids), texts),
                )

    encode_udf = batch_udf(
        encode_batches, "token_ids array<int>, n_tokens long, round_trip boolean"
    )
    return with_struct_fields(documents, encode_udf(F.make_valid_utf8(text_or_empty())))


def decode(df: DataFrame, model: PieceModel) -> DataFrame:
    """Add `text`, decoded from `token_ids`.

    A null or empty list decodes to an empty string. Control ids are skipped, null and
    out-of-vocabulary ids decode to `UNKNOWN_TEXT`, and invalid UTF-8 is replaced with U+FFFD.
    """
    broadcast_model = df.sparkSession.sparkContext.broadcast(vars(model))

    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(Decoder(PieceModel(**broadcast_model.value)), batches)

    return df.withColumn("text", batch_udf(decode_batches, "string")("token_ids"))
