"""Detect benchmark passages in training documents by winnowing, using only Spark built-ins.

The fingerprint of a window of words is the minimum hash of its n-grams (Schleimer, Wilkerson and
Aiken, "Winnowing", SIGMOD 2003). Identical windows have identical fingerprints and adjacent windows
usually share one, so only about one row per three words is joined to the benchmark, without
missing any shared window. Fingerprint hits are expanded to full windows and verified word by word.
"""

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from papertrends.llm.arrays import bind, indices
from papertrends.llm.corpus import join_by_digest, text_digest, text_or_empty
from papertrends.operators.skew import LookupTable, spread_by_row_position
from papertrends.workspace import Staging, save_result

WINDOW_WORDS = 10
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def _words() -> Column:
    lowercased = F.translate(
        text_or_empty(), string.ascii_uppercase, string.ascii_lowercase
    )
    return F.regexp_extract_all(lowercased, F.lit(WORD_PATTERN), 0)


def winnow(words: Column, window_size: int) -> Column:
    """Return the `fingerprint` of each word window, with the `start` where it is first selected.

    A selected fingerprint covers at most `_grams_per_window(window_size)` consecutive windows.
    """
    num_grams = _grams_per_window(window_size)
    gram_size = window_size - num_grams + 1

    def map_windows(values: Column, size: int, combine) -> Column:
        starts = indices(F.size(values) - size + 1)
        return F.transform(
            starts, lambda pos: combine(*(values[pos + i] for i in range(size)))
        )

    def select_fingerprints(grams: Column, min_hashes: Column) -> Column:
        def is_new(pos: Column) -> Column:
            changed = (min_hashes[pos] != min_hashes[pos - 1]) | (
                grams[pos - 1] == min_hashes[pos - 1]
            )
            return F.when(pos > 0, changed).otherwise(True)

        return F.transform(
            F.filter(indices(F.size(min_hashes)), is_new),
            lambda pos: F.struct(
                pos.alias("start"), min_hashes[pos].alias("fingerprint")
            ),
        )

    def compute_fingerprints(grams: Column) -> Column:
        minima = map_windows(grams, num_grams, F.least) if num_grams > 1 else grams
        return bind(minima, lambda min_hashes: select_fingerprints(grams, min_hashes))

    hashes = F.transform(words, lambda word: F.xxhash64(word))
    return bind(
        bind(hashes, lambda bound: map_windows(bound, gram_size, F.xxhash64)),
        compute_fingerprints,
    )


def _grams_per_window(window_size: int) -> int:
    return (window_size + 1) // 2


def _winnow_window_sizes(window_words: int) -> list[int]:
    """Return winnowing window sizes in descending order. Short items use the largest that fits."""
    return [window_words >> shift for shift in range(window_words.bit_length())]


def _build_benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Return each item's distinct windows with their `length` and first fingerprint."""
    items = benchmark.select("item_id", _words().alias("words")).where(
        F.size("words") > 0
    )
    last_start = F.greatest(F.size("words") - window_words + 1, F.lit(1))
    windows = items.withColumn(
        "start", F.explode(F.sequence(F.lit(1), last_start))
    ).select("item_id", F.slice("words", F.col("start"), window_words).alias("words"))

    def get_first_fingerprint(window_size: int) -> Column:
        first = winnow(F.col("words"), window_size)[0].withField(
            "stretch", F.lit(window_size)
        )
        return F.when(F.size("words") >= window_size, first)

    fingerprinted = windows.distinct().withColumn(
        "first",
        F.coalesce(*map(get_first_fingerprint, _winnow_window_sizes(window_words))),
    )
    return fingerprinted.select(
        "item_id",
        F.array_join("words", " ").alias("window"),
        F.size("words").alias("length"),
        "first.stretch",
        "first.fingerprint",
    )


def _occurrences(
    documents: DataFrame, benchmark: DataFrame, window_words: int, staging: Staging
) -> DataFrame:
    """Return the text `digest`, `start`, `end` and `item_id` of each benchmark window match."""
    windows = staging.pin(_build_benchmark_windows(benchmark, window_words))
    benchmark_keys = staging.pin(
        windows.select("stretch", "fingerprint", "length").distinct()
    )
    window_sizes = [
        row.stretch for row in benchmark_keys.select("stretch").distinct().collect()
    ]
    fingerprint_array = F.concat(
        *(winnow(F.col("words"), size) for size in window_sizes or [window_words])
    )
    num_shifts = _grams_per_window(window_words)
    salt_by = spread_by_row_position("digest")

    # Use a separate `marks` column and an outer generator so that codegen streams fingerprints
    # into the join without copying the words array for each one or adding an inferred filter.
    fingerprints = (
        documents.select(text_digest(), _words().alias("words"))
        .withColumn("marks", fingerprint_array)
        .select("digest", "words", F.inline_outer("marks"))
        .withColumn(
            "words", F.slice("words", F.col("start") + 1, window_words + num_shifts - 1)
        )
    )
    hits = LookupTable(benchmark_keys.drop("stretch"), ["fingerprint"]).join(
        fingerprints, salt_by
    )
    candidates = (
        hits.withColumn("shift", F.explode(F.sequence(F.lit(0), F.lit(num_shifts - 1))))
        .where("shift + length <= size(words)")
        .selectExpr(
            "digest",
            "start + shift AS start",
            "start + shift + length AS end",
            "array_join(slice(words, shift + 1, length), ' ') AS window",
        )
    )
    matches = LookupTable(windows.select("window", "item_id"), ["window"]).join(
        candidates, salt_by
    )
    return matches.drop("window").distinct()


def _find_contaminated_texts(
    documents: DataFrame, benchmark: DataFrame, window_words: int
) -> DataFrame:
    """Return each distinct contaminated text with its `item_ids` and matches merged into `spans`."""
    window_spec = Window.partitionBy("digest").orderBy("start", "end", "item_id")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    with Staging(documents.sparkSession) as staging:
        texts = (
            _occurrences(documents, benchmark, window_words, staging)
            .withColumn("opens", F.col("start") > prev_max_end)
            .withColumn("span", F.count_if("opens").over(window_spec))
            .groupBy("digest", "span")
            .agg(
                F.struct(
                    F.min("start").alias("start"), F.max("end").alias("end")
                ).alias("words"),
                F.collect_set("item_id").alias("ids"),
            )
            .groupBy("digest")
            .agg(
                F.sort_array(F.collect_list("words")).alias("spans"),
                F.sort_array(F.array_distinct(F.flatten(F.collect_list("ids")))).alias(
                    "item_ids"
                ),
            )
        )
        return save_result(texts, "contamination")


def mark_contamination(
    documents: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Add `n_words`, contaminated `spans`, their word count `n_hit` and the matched `item_ids`.

    `benchmark` has `item_id` and `text`. Words are runs of ASCII letters, digits and non-ASCII
    characters, compared with A-Z lowercased. A window is `window_words` consecutive words of an
    item, or the whole item if it is shorter. Spans are zero-based word offsets with an exclusive
    end.

    Null and empty texts have no words, in either input. Long texts are never truncated. Duplicate
    documents get identical results, and duplicate items count once. An item with a null id still
    matches but is omitted from `item_ids`. An empty benchmark matches nothing.
    """
    marked = join_by_digest(
        documents, _find_contaminated_texts(documents, benchmark, window_words)
    )
    for name in "spans", "item_ids":
        marked = marked.withColumn(name, F.coalesce(name, F.array()))
    n_hit = F.aggregate(
        "spans", F.lit(0), lambda acc, span: acc + span.end - span.start
    )
    n_words = F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN))
    return marked.withColumns(
        {"n_words": n_words.cast("long"), "n_hit": n_hit.cast("long")}
    )


def decontaminate(
    documents: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Drop the documents that `mark_contamination` would flag, leaving the columns unchanged."""
    contaminated = _find_contaminated_texts(documents, benchmark, window_words)
    return join_by_digest(documents, contaminated.select("digest"), "left_anti")
