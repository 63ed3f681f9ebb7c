"""Detects and masks credentials using regex patterns and assignments to sensitive names."""

import operator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from papertrends.llm import assignments
from papertrends.llm.batches import sliced_udf
from papertrends.llm.corpus import text_or_empty
from papertrends.llm.spans import (
    SpanPattern,
    sort_by_start,
    find_pattern_spans,
    replace_spans,
)

MASK = "[SECRET]"

_ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*+[:=]\x20*+["']?([A-Za-z0-9+/_.=-]+)"""


def _may_contain_assignment(text: Column) -> Column:
    return text.contains("=") | text.contains(":")


PATTERNS = (
    SpanPattern(
        "assign",
        _ASSIGNMENT_PATTERN,
        is_valid=lambda value: F.length(F.regexp_extract(value, _ASSIGNMENT_PATTERN, 2))
        >= 6,
        clue=_may_contain_assignment,
    ),
    SpanPattern("access", "AKIA[A-Z0-9]{16,}", clue=lambda text: text.contains("AKIA")),
    SpanPattern("hex", "[0-9a-f]{24,}+"),
)


def _find_assigned_secrets(text: Column, min_score: float) -> Column:
    """Find the spans of assigned secrets, lexing only texts that contain an assignment marker."""
    span_type = pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})

    def scan(texts: pa.Array) -> pa.Array:
        spans = [
            assignments.find_secret_spans(text or "", min_score)
            for text in texts.to_pylist()
        ]
        return pa.array(spans, pa.list_(span_type))

    scan_udf = sliced_udf(scan, "array<struct<kind: string, start: int, end: int>>")
    has_marker = reduce(
        operator.or_, map(text.contains, assignments.ASSIGNMENT_MARKERS)
    )
    return scan_udf(F.when(has_marker, F.make_valid_utf8(text)))


def _find_spans(min_score: float) -> Column:
    text = text_or_empty()
    return sort_by_start(
        F.concat(
            find_pattern_spans(text, PATTERNS), _find_assigned_secrets(text, min_score)
        )
    )


def _mask_spans(spans: Column) -> Column:
    return replace_spans(F.col("text"), spans, lambda span: F.lit(MASK))


def scan_secrets(
    documents: DataFrame, min_score: float = assignments.MIN_SCORE
) -> DataFrame:
    """Add `spans` (kind, start, end), sorted by start, and `masked_text`. Requires no shuffle.

    The kinds in `PATTERNS` are regex matches. A `literal` is assigned directly to a sensitive name,
    and a `constant` is assigned through other variables or concatenation; both must score at least
    `min_score`. Spans of different kinds may overlap; ties on start follow the order of `PATTERNS`,
    with `literal` and `constant` spans last. Null or empty text has no spans and is left unchanged.
    Texts are never truncated, and duplicate rows get identical results.
    """
    scanned = documents.withColumn("spans", _find_spans(min_score))
    return scanned.withColumn("masked_text", _mask_spans(F.col("spans")))


def mask_secrets(
    documents: DataFrame, min_score: float = assignments.MIN_SCORE
) -> DataFrame:
    """Mask the secrets that `scan_secrets` detects in `text`, preserving all rows and columns."""
    return documents.withColumn("text", _mask_spans(_find_spans(min_score)))
