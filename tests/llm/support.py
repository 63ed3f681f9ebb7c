"""Small synthetic corpora and helpers for testing the corpus operators."""

import hashlib
import random
import re
import string

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from papertrends.llm import language_model
from papertrends.operators import graph, skew
from tests.support import make_df

DOCUMENT_SCHEMA = "doc_id long, text string"
EDGE_CASE_DOCUMENTS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\n"),
    (9004, "a repeated row"),
    (9004, "a repeated row"),
    (9005, "one id"),
    (9005, "with two texts"),
    (None, "no id at all"),
    (None, None),
    (9006, "Ünï 😀 ΟΔΟΣ \x00 \ufeffx"),
]
INTERNAL_COLUMN_NAMES = (
    "digest",
    "node",
    "count",
    "start",
    "words",
    "_salt",
    "with.dot",
)

_TO_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_TABLE_SCHEMAS = {
    "documents": {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    },
    "labels": {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()},
    "benchmark": {"item_id": pa.int64(), "text": pa.string()},
    "embeddings": {
        "vec_id": pa.int64(),
        "embedding": pa.list_(pa.float32()),
        "label": pa.int32(),
    },
}


class TextGenerator(random.Random):
    """Generate random words and word substitutions."""

    def words(self, count):
        return [
            "".join(self.choices(string.ascii_lowercase, k=6)) for _ in range(count)
        ]

    def text(self, count):
        return " ".join(self.words(count))

    def edited(self, words, num_edits):
        words = list(words)
        for i in self.sample(range(len(words)), num_edits):
            words[i] = self.text(1)
        return words


def lower(text):
    return (text or "").translate(_TO_LOWER)


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", lower(text))


def sha256(parts):
    return hashlib.sha256(",".join(parts).encode()).hexdigest()


def write_corpus(output_dir, **tables):
    """Write the corpus tables as Parquet. Omitted tables are empty; short rows are null-padded."""
    for name, columns in _TABLE_SCHEMAS.items():
        rows = [dict(zip(columns, row)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(rows, pa.schema(columns)),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def make_df_with_colliding_columns(
    spark, rows, *output_columns, schema=DOCUMENT_SCHEMA
):
    """Build a DataFrame with extra columns whose names collide with internal and output columns."""
    extra_columns = {
        name: F.lit("mine") for name in (*INTERNAL_COLUMN_NAMES, *output_columns)
    }
    return make_df(spark, rows, schema).coalesce(2).withColumns(extra_columns)


def assert_extra_columns_preserved(rows):
    assert all(row[name] == "mine" for row in rows for name in INTERNAL_COLUMN_NAMES)


def force_large_input_paths(monkeypatch):
    """Lower the thresholds so small inputs use salting, shuffle joins and graph contraction."""
    monkeypatch.setattr(skew, "MIN_ROWS_PER_SALT", 8)
    monkeypatch.setattr(skew, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(language_model, "OCCURRENCES_PER_SALT", 8)
    monkeypatch.setattr(graph, "FINISH_EDGES", 50)


def expected_span_report(doc_id, spans, kinds):
    """Return the id, counts and checksum expected from a span query for (kind, start, end) spans."""
    sorted_spans = sorted(spans, key=lambda span: (span[1], kinds.index(span[0])))
    counts = (sum(span[0] == kind for span in spans) for kind in kinds)
    return doc_id, *counts, sha256(":".join(map(str, span)) for span in sorted_spans)
