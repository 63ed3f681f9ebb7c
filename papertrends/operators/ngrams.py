"""Extract n-grams from the tokens of a title or the characters of a token.

N-grams are built by exploding positions rather than with array lambdas, which Spark interprets.
This keeps the plan in whole-stage codegen from the scan to the partial aggregation, and text is
split only once for all n-gram sizes.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame

from papertrends.functions.text import tokens
from papertrends.operators.stop_words import StopWords
from papertrends.operators.unions import union_by_name

GRAM_SIZES = (1, 2, 3)


def window_columns(width: int) -> list[str]:
    """Return the names of the columns that `sliding_windows` adds."""
    return [f"item_{offset}" for offset in range(width)]


def sliding_windows(
    df: DataFrame, keep: Sequence[str], items: Column, width: int
) -> DataFrame:
    """Return one row per array element, with it and its successors as null-padded columns."""
    first_column, *next_columns = window_columns(width)
    next_exprs = [
        f"get(_items, _at + {offset}) AS {name}"
        for offset, name in enumerate(next_columns, 1)
    ]
    # With an inner explode, the optimizer adds a non-empty filter that evaluates `items` again.
    return (
        df.select(*keep, items.alias("_items"))
        .selectExpr("*", f"posexplode_outer(_items) AS (_at, {first_column})")
        .selectExpr(*keep, first_column, *next_exprs)
    )


def _concat_sql(parts: Sequence[str], separator: str) -> str:
    """Build SQL that concatenates parts with a separator. Unlike concat_ws, it propagates nulls."""
    separator_sql = f", '{separator}', "
    return f"concat({separator_sql.join(parts)})"


def windows_to_grams(
    windows: DataFrame, keep: Sequence[str], sizes: Sequence[int], separator: str = " "
) -> DataFrame:
    """Return one (`n`, `word`) row for each window and size whose first n items are non-null."""
    if not sizes or min(sizes) < 1:
        raise ValueError(f"Gram sizes must be positive, not {sizes}")
    gram_exprs = [
        f"{n}, {_concat_sql(window_columns(n), separator)}" for n in sorted(set(sizes))
    ]
    stack_sql = f"stack({len(gram_exprs)}, {', '.join(gram_exprs)}) AS (n, word)"
    # A later join on n would otherwise add its null check to one branch, preventing shuffle reuse.
    return windows.selectExpr(*keep, stack_sql).where(
        "word IS NOT NULL AND n IS NOT NULL"
    )


def extract_title_grams(
    df: DataFrame,
    stop_words: StopWords,
    keep: Sequence[str],
    sizes: Sequence[int] = GRAM_SIZES,
) -> DataFrame:
    """Return one (`n`, `word`) row per n-gram occurrence in `title` that has no stop words.

    Stop words are nulled in place rather than removed, so 'graphs and networks' has no 2-gram.
    """
    windows = sliding_windows(df, keep, tokens("title"), max(sizes))
    return windows_to_grams(
        stop_words.blank(windows, window_columns(max(sizes))), keep, sizes
    )


def count_grams_per_title(
    df: DataFrame, stop_words: StopWords, keep: Sequence[str]
) -> DataFrame:
    """Count `occurrences` of each distinct n-gram (see `extract_title_grams`) per input row.

    An aggregation would create nearly one group per n-gram, so each title's n-grams are instead
    sorted and run-length encoded within the row, which avoids a shuffle.
    """
    gram_parts = (
        [f"get(kept_tokens, i + {offset})" for offset in range(n)] for n in GRAM_SIZES
    )
    grams_at_index_sql = ", ".join(
        _concat_sql(token_exprs, " ") for token_exprs in gram_parts
    )
    all_grams_sql = (
        f"flatten(transform(kept_tokens, (token, i) -> array({grams_at_index_sql})))"
    )
    run_ends_sql = (
        "transform(_grams, (gram, i) -> if(gram <=> get(_grams, i + 1), NULL, i))"
    )
    return (
        stop_words.tokenize(df)
        .selectExpr(*keep, f"sort_array(array_compact({all_grams_sql})) AS _grams")
        .selectExpr("*", f"array_compact({run_ends_sql}) AS _ends")
        .selectExpr("*", "posexplode_outer(_ends) AS (_run, _end)")
        .where("_end IS NOT NULL")
        .selectExpr(
            *keep,
            "_grams[_end] AS word",
            "length(word) - length(replace(word, ' ')) + 1 AS n",
            "bigint(_end - coalesce(get(_ends, _run - 1), -1)) AS occurrences",
        )
    )
