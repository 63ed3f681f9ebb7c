import os
import random
import struct
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from papertrends.llm import piece_coding, queries
from papertrends.llm.piece_coding import Decoder, Encoder
from papertrends.llm.piece_lattice import suffix_array
from papertrends.llm.piece_model import PieceKind, read_piece_model
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_DOCUMENTS,
    TextGenerator,
    assert_extra_columns_preserved,
    make_df_with_colliding_columns,
)
from tests.support import make_df, read_table, collect_tuples

TEXTS = st.text() | st.text("ab -▁\n") | st.text("the ingé😀=.")


@pytest.fixture(scope="module")
def model():
    return queries.load_piece_model()


@pytest.fixture(scope="module")
def codec(model):
    return Encoder(model), Decoder(model)


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(
        str(Path(os.environ["TOKENIZER_DIR"], queries.PIECE_MODEL_FILE))
    )


@given(st.lists(st.integers(1, 3) | st.integers(1, 5_000), min_size=1, max_size=200))
def test_suffix_array_sorts_suffixes(symbols):
    prefixes = [symbols[i : i + 40] for i in suffix_array(np.array(symbols), 40)]
    assert prefixes == sorted(symbols[i : i + 40] for i in range(len(symbols)))


@settings(deadline=None, database=None)
@given(texts=st.lists(TEXTS, min_size=1, max_size=8))
def test_encoding_and_decoding_match_sentencepiece(codec, library, texts):
    encoder, decoder = codec
    ids = encoder(pa.array(texts))
    assert ids.to_pylist() == library.encode(texts)
    assert decoder(ids).to_pylist() == [text.replace("▁", " ") for text in texts]


def test_corpus_encoding_matches_sentencepiece(spark, sample_dir, library):
    texts = {
        row["doc_id"]: row["text"] or "" for row in read_table(sample_dir, "documents")
    }
    rows = queries.document_tokens(spark, sample_dir).collect()
    assert {row.doc_id: row.token_ids for row in rows} == dict(
        zip(texts, library.encode(list(texts.values())))
    )
    assert all(row.round_trip and row.n_tokens == len(row.token_ids) for row in rows)


def test_edge_case_documents_round_trip(spark, model, library):
    long_texts = [
        (1, TextGenerator(1).text(200) * 1_000),
        (2, "a" * 20_001),
        (3, " " * 999),
        (4, "a▁b"),
    ]
    documents_df = make_df_with_colliding_columns(
        spark, EDGE_CASE_DOCUMENTS + long_texts, "token_ids", "N_TOKENS"
    )
    encoded_df = piece_coding.encode(documents_df, model).selectExpr(
        "*", "text AS original"
    )
    rows = piece_coding.decode(encoded_df, model).collect()
    assert len(rows) == len(EDGE_CASE_DOCUMENTS + long_texts)
    assert_extra_columns_preserved(rows)
    for row in rows:
        assert row.token_ids == library.encode(row.original or "")
        assert row.round_trip == (row.text == (row.original or "")) == (row.doc_id != 4)


def test_decode_handles_null_special_and_invalid_ids(spark, model, library):
    word_ids = library.encode("word")
    id_lists = [
        None,
        [],
        [1, *word_ids, 2],
        [*word_ids, 0],
        [None],
        [-1, 32_000],
        [3 + 0xFF],
    ]
    decoded_df = piece_coding.decode(
        make_df(spark, zip(id_lists), "token_ids array<int>"), model
    )
    expected = ["", "", "word", "word ⁇ ", " ⁇ ", " ⁇  ⁇ ", "�"]
    assert collect_tuples(decoded_df.coalesce(1), "text") == list(zip(expected))


def test_empty_input_returns_no_rows(spark, model):
    encoded_df = piece_coding.encode(make_df(spark, [], DOCUMENT_SCHEMA), model)
    assert piece_coding.decode(encoded_df, model).collect() == []


def make_random_unigram_model(with_bytes):
    """Return a serialised model of randomly scored short pieces over a three-character alphabet."""

    def encode_field(number, content):
        return bytes([number * 8 + 2, len(content)]) + content

    def encode_piece(text, kind, score=0.0):
        body = (
            encode_field(1, text.encode())
            + b"\x15"
            + struct.pack("<f", score)
            + bytes([0x18, kind])
        )
        return encode_field(1, body)

    rng = random.Random(5)
    texts = sorted(
        {"".join(rng.choices("ab▁", k=rng.randint(1, 4))) for _ in range(150)}
    )
    pieces = [encode_piece("<unk>", PieceKind.UNKNOWN)]
    pieces += [
        encode_piece(f"<0x{byte:02X}>", PieceKind.BYTE)
        for byte in range(256 * with_bytes)
    ]
    pieces += [
        encode_piece(text, PieceKind.NORMAL, -rng.uniform(1, 9)) for text in texts
    ]
    byte_fallback_spec = bytes([0x98, 0x02, with_bytes])
    keep_whitespace_spec = b"\x20\x00"
    return (
        b"".join(pieces)
        + encode_field(2, byte_fallback_spec)
        + encode_field(3, keep_whitespace_spec)
    )


def test_unigram_model_selects_highest_scoring_segmentation(tmp_path):
    (tmp_path / "unigram.model").write_bytes(make_random_unigram_model(with_bytes=True))
    processor = SentencePieceProcessor(str(tmp_path / "unigram.model"))
    texts = [
        "".join(random.Random(seed).choices("aaabbb é", k=40)) for seed in range(200)
    ]
    encoded = Encoder(read_piece_model(tmp_path / "unigram.model"))(
        pa.array(texts)
    ).to_pylist()
    assert processor.decode(encoded) == texts
    for ids, expected_ids in zip(encoded, processor.encode(texts)):
        assert sum(processor.get_score(ids)) == pytest.approx(
            sum(processor.get_score(expected_ids))
        )


def test_rejects_lossy_model(tmp_path):
    (tmp_path / "lossy.model").write_bytes(make_random_unigram_model(with_bytes=False))
    with pytest.raises(ValueError, match="lossless"):
        read_piece_model(tmp_path / "lossy.model")
