"""Stop word filtering and title language detection by stop word voting."""

import unicodedata
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from typing import Self

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from papertrends import schemas
from papertrends.functions.text import tokens
from papertrends.operators.skew import LookupTable, salted_join, spread_by_row_position

ENGLISH = "en"
INLINE_ENTRIES = 50_000

# Maps language codes to the names of Spark's built-in stop word lists.
BUNDLED_LISTS = {
    "de": "german",
    "en": "english",
    "es": "spanish",
    "fr": "french",
    "hu": "hungarian",
    "it": "italian",
    "pt": "portuguese",
    "ru": "russian",
}


class StopWords:
    """A table of (lang, word) entries that can be applied to batch or streaming DataFrames.

    Tables with up to `INLINE_ENTRIES` entries are inlined in the query plan as hash sets, avoiding
    joins and shuffles. Larger tables are joined instead, with the same results.
    """

    def __init__(self, table: DataFrame):
        self.table = table.select("lang", "word")
        entries = self.table.take(INLINE_ENTRIES + 1)
        self._inline = len(entries) <= INLINE_ENTRIES
        self._lists: dict[str, set[str]] = defaultdict(set)
        for lang, word in entries if self._inline else ():
            if _is_valid_token(word):
                self._lists[lang].add(word)

    @classmethod
    def from_lists(
        cls, spark: SparkSession, lists: Mapping[str, Iterable[str]]
    ) -> Self:
        """Create an instance from a mapping of language codes to words."""
        entries = [(lang, word) for lang, words in lists.items() for word in words]
        return cls(spark.createDataFrame(entries, schemas.STOP_WORD_SCHEMA))

    @classmethod
    def bundled(
        cls,
        spark: SparkSession,
        languages: Iterable[str] = tuple(BUNDLED_LISTS),
        extra: Mapping[str, Iterable[str]] | None = None,
    ) -> Self:
        """Load Spark's built-in lists plus `extra` words it lacks, such as Indonesian and Arabic."""
        lists = defaultdict(
            list, {lang: list(words) for lang, words in (extra or {}).items()}
        )
        for lang in languages:
            lists[lang] += StopWordsRemover.loadDefaultStopWords(BUNDLED_LISTS[lang])
        return cls.from_lists(spark, lists)

    def merged(self) -> DataFrame:
        """Return one row per distinct word, with the sorted `languages` whose lists contain it."""
        languages = F.sort_array(F.collect_set("lang"))
        return self.table.groupBy("word").agg(languages.alias("languages"))

    def fingerprint(self) -> int:
        """Return a checksum that changes when a word is added to or removed from the `merged` list."""
        (checksum,) = (
            self.table.select("word")
            .distinct()
            .agg(F.bit_xor(F.xxhash64("word")))
            .first()
        )
        return checksum or 0

    def blank(
        self, df: DataFrame, columns: Sequence[str], lang: str | None = None
    ) -> DataFrame:
        """Replace stop words in token columns with null, using all languages unless `lang` is set."""
        if self._inline:
            return df.withColumns(
                {
                    name: F.expr(f"if({self._listed(name, lang)}, NULL, {name})")
                    for name in columns
                }
            )
        entries = self.table.where(F.col("lang") == lang) if lang else self.table
        for name in columns:
            words = entries.selectExpr(
                f"word AS {name}", "word AS _stop_word"
            ).distinct()
            joined = LookupTable(words, [name]).join(
                df, spread_by_row_position(*columns), "left"
            )
            df = joined.withColumn(name, F.nullif(name, "_stop_word")).select(
                df.columns
            )
        return df

    def tokenize(self, df: DataFrame) -> DataFrame:
        """Tokenize `title`, adding the arrays `tokens`, `kept_tokens` (stop words replaced with
        null) and `stop_tokens` (stop words only).
        """
        tokenized = df.withColumn("tokens", tokens("title"))
        if self._inline:
            is_stop_word = self._listed("t")
        else:
            matches_by_title = self._listed_title_words(df).groupBy("title")
            tokenized = _join_by_title(
                tokenized, matches_by_title.agg(F.collect_set("word").alias("_found"))
            )
            is_stop_word = "array_contains(_found, t)"
        return tokenized.selectExpr(
            *df.columns,
            "tokens",
            f"transform(tokens, t -> if({is_stop_word}, NULL, t)) AS kept_tokens",
            f"filter(tokens, t -> {is_stop_word}) AS stop_tokens",
        )

    def vote(self, df: DataFrame) -> DataFrame:
        """Add `english_votes`, `other_votes` and `is_english` based on the stop words in `title`.

        Each token votes for every language whose list contains it; `other_votes` is the highest
        non-English total. A title is English if it has a letter a-z and no language has more votes.
        """
        vote_counts = self._inline_votes(df) if self._inline else self._joined_votes(df)
        # inline() blocks predicate pushdown. If pushed down, a filter on is_english would
        # tokenize each title once per language.
        has_latin_expr = (
            "coalesce(exists(tokens, token -> token RLIKE '[a-z]'), false) AS _latin"
        )
        votes_expr = f"inline(array(struct(_english AS english_votes, _other AS other_votes, {has_latin_expr})))"
        return (
            vote_counts.select(*df.columns, F.expr(votes_expr))
            .withColumn("is_english", F.expr("_latin AND english_votes >= other_votes"))
            .drop("_latin")
        )

    def _listed(self, token: str, lang: str | None = None) -> str:
        words = (
            set().union(*self._lists.values())
            if lang is None
            else self._lists.get(lang, ())
        )
        literals = ", ".join(f"'{word}'" for word in sorted(words))
        return f"{token} IN ({literals})" if literals else "false"

    def _inline_votes(self, df: DataFrame) -> DataFrame:
        def build_max_votes_expr(languages: Iterable[str]) -> str:
            predicates = (self._listed("t", lang) for lang in languages)
            votes = (
                f"size(filter(stop_tokens, t -> {predicate}))"
                for predicate in predicates
            )
            return f"array_max(array({', '.join(['0', *votes])}))"

        return self.tokenize(df).selectExpr(
            "*",
            f"{build_max_votes_expr([ENGLISH])} AS _english",
            f"{build_max_votes_expr(sorted(self._lists.keys() - {ENGLISH}))} AS _other",
        )

    def _joined_votes(self, df: DataFrame) -> DataFrame:
        votes = (
            self._listed_title_words(df)
            .groupBy("title", "lang")
            .count()
            .groupBy("title")
            .agg(
                F.expr(
                    f"int(max(count) FILTER (WHERE lang = '{ENGLISH}')) AS _english"
                ),
                F.expr(f"int(max(count) FILTER (WHERE lang != '{ENGLISH}')) AS _other"),
            )
        )
        tokenized = df.withColumn("tokens", tokens("title"))
        return _join_by_title(tokenized, votes).fillna(0, ["_english", "_other"])

    def _listed_title_words(self, df: DataFrame) -> DataFrame:
        """Return a row per distinct title, stop word occurrence and language. These words are hot keys."""
        words = (
            df.select("title").distinct().withColumn("word", F.explode(tokens("title")))
        )
        return LookupTable(self.table.distinct(), ["word"]).join(words, ["title"])


def _join_by_title(df: DataFrame, title_aggregates: DataFrame) -> DataFrame:
    return salted_join(
        df, title_aggregates, ["title"], spread_by_row_position(), "left"
    )


def _is_valid_token(word: str | None) -> bool:
    """Check that a word has only letters and marks. Only these can match, and they need no escaping."""
    return bool(word) and all(unicodedata.category(char)[0] in "LM" for char in word)
