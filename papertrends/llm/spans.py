"""Finds, lists and replaces text spans using built-in Spark functions.

A span has a `start` and an exclusive `end`, both zero-based code point offsets.
"""

import codecs
import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from papertrends.llm.arrays import bind, indices, prefix_scan


@dataclass(frozen=True)
class SpanPattern:
    """A kind of span, defined as the leftmost non-overlapping regex matches that pass `is_valid`.

    `clue` is a cheap prefilter that must be true for every text containing a match.
    """

    kind: str
    regex: str
    is_valid: Callable[[Column], Column] = lambda value: F.lit(True)
    clue: Callable[[Column], Column] = lambda text: F.lit(True)


def span(kind: Column, start: Column, end: Column, *extra_fields: Column) -> Column:
    return F.struct(
        kind.alias("kind"), start.alias("start"), end.alias("end"), *extra_fields
    )


def matches(text: Column, regex: str) -> Column:
    """Return each match's `start`, `end` and `value`. The regex must not produce empty matches."""

    def build_match(value: Column, end: Column) -> Column:
        start = end - F.length(value)
        return F.struct(start.alias("start"), end.alias("end"), value.alias("value"))

    def locate_matches(values: Column) -> Column:
        gaps = F.slice(F.split(text, regex), 1, F.size(values))
        segment_lengths = F.zip_with(
            gaps, values, lambda gap, value: F.length(gap) + F.length(value)
        )
        spans = F.zip_with(
            values, prefix_scan(segment_lengths, operator.add), build_match
        )
        return F.when(F.size(values) > 0, spans).otherwise(F.array())

    return bind(F.regexp_extract_all(text, F.lit(regex), 0), locate_matches)


def sort_by_start(spans: Column) -> Column:
    """Sort spans by `start`, preserving the order of ties."""
    keyed = F.transform(
        spans,
        lambda item, i: F.struct(
            item.start.alias("start"), i.alias("at"), item.alias("one")
        ),
    )
    return F.sort_array(keyed)["one"]


def find_pattern_spans(text: Column, patterns: Sequence[SpanPattern]) -> Column:
    """Return each valid match's `kind`, `start` and `end`, sorted by start, then pattern order."""

    def find_spans(pattern: SpanPattern) -> Column:
        valid_matches = F.filter(
            matches(text, pattern.regex), lambda match: pattern.is_valid(match.value)
        )
        spans = F.transform(
            valid_matches,
            lambda match: span(F.lit(pattern.kind), match.start, match.end),
        )
        return F.when(pattern.clue(text), spans).otherwise(F.array())

    return sort_by_start(F.concat(*map(find_spans, patterns)))


def encode_fixed_width(text: Column) -> Column:
    """Encode text as UTF-32 so `slice_fixed_width` can slice it without scanning from the start."""
    return F.encode(F.make_valid_utf8(text), "UTF-32")


def slice_fixed_width(encoded: Column, start: Column, end: Column) -> Column:
    """Decode `encode_fixed_width` output between two offsets. Empty if `end` precedes `start`."""
    sliced = F.substring(encoded, start * 4 + 1, F.greatest(end - start, F.lit(0)) * 4)
    return F.decode(F.concat(F.lit(codecs.BOM_UTF32_BE), sliced), "UTF-32")


def replace_spans(
    text: Column, spans: Column, replacement: Callable[[Column], Column]
) -> Column:
    """Replace sorted spans in a text. Overlapping spans merge and use the first's replacement."""

    def rebuild_text(context: Column) -> Column:
        def build_segment(i: Column) -> Column:
            current_span = context.spans[i]
            previous_end = context.reach[i]
            segment = F.concat(
                slice_fixed_width(context.wide, previous_end, current_span.start),
                replacement(current_span),
            )
            return F.when(current_span.start >= previous_end, segment)

        segments = F.transform(indices(F.size(context.spans)), build_segment)
        length = F.shiftright(F.length(context.wide), 2)
        suffix = slice_fixed_width(
            context.wide, F.element_at(context.reach, -1), length
        )
        return F.concat(F.array_join(segments, ""), suffix)

    def apply_replacements(sorted_spans: Column) -> Column:
        running_max_end = prefix_scan(
            F.array_prepend(sorted_spans["end"], 0), F.greatest
        ).alias("reach")
        context = F.struct(
            encode_fixed_width(text).alias("wide"),
            sorted_spans.alias("spans"),
            running_max_end,
        )
        return F.when(F.size(sorted_spans) > 0, bind(context, rebuild_text)).otherwise(
            text
        )

    return bind(spans, apply_replacements)
