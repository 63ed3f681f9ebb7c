"""Finds passages that are exact or near duplicates of one in a document with a lower id.

1. Every n-gram is a seed, and n-grams are short enough that no passage has enough edits to break
   them all. Each occurrence of a seed is matched only to its first occurrence, so the number of
   matches is linear, not quadratic, in the number of documents sharing a passage.
2. A document's matches with each source are chained, unless there are few enough to be
   coincidental. Each chain is aligned word by word, on excerpts that are extended for as long as
   the texts keep matching.
3. This can miss a duplicate whose seeds first occurred elsewhere. Ranges of such seeds are
   therefore matched again: by every window of `min_words` words, and by pairs of nearby seeds,
   whose matches are chained and aligned as in step 2.
4. If the text with the first occurrence yields no passage, it may only quote part of one. The later
   texts are then matched against each other, using the bigrams around what they share with it.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from papertrends.llm import first_holders, shared_runs
from papertrends.llm.arrays import bind
from papertrends.llm.batches import (
    Group,
    Ragged,
    map_groups_to_batches,
    map_batches,
    per_group,
    record,
    releasing_shuffles,
    sliced_udf,
)
from papertrends.llm.comparing import MatchConfig, Rows, compare
from papertrends.llm.corpus import (
    join_by_digest,
    digest_of,
    unique_column_name,
    text_or_empty,
)
from papertrends.llm.seeding import CODE, repeated_grams, unpack_codes, hash_all_ngrams
from papertrends.llm.shared_runs import PAIR_DTYPE, SOURCE_KEYS, TEXT_KEYS
from papertrends.llm.spans import matches, replace_spans
from papertrends.llm.words import mix64, hash_words
from papertrends.operators.skew import SaltedJoin
from papertrends.operators.unions import union_by_name
from papertrends.workspace import Staging, save_result

# Shuffle a large corpus in rounds, so only part of a table is duplicated on disk at any time.
TURNS = 3
SMALL_CORPUS_WORDS = 1_000_000
# Up to this many requests, broadcast their ids to avoid shuffling unreferenced texts.
FEW_REQUESTS = 1_000_000
# The flanks for one source are processed in a single task, unless they exceed this many words.
CROWD_WORDS = 1_000_000

_RANGES = "start int, end int, source_start int, source_end int"
_FIELDS = {
    "request": f"source_id long, source_checksum int, {_RANGES}, margin int, chain binary",
    "passage": f"source_id long, {_RANGES}, edits int",
    "flank": "source_id long, start int, codes binary",
    "paired": "pairs binary",
}
_KINDS = {
    kind: f"doc_id long, checksum int, {fields}" for kind, fields in _FIELDS.items()
}
_FLANK_SEED_WORDS = 2
_GROWTH = 8
# An extra shuffle round pays off if it handles one seed per this many corpus words.
_WORDS_PER_SEED = 8


def _checksum(documents: DataFrame) -> Column | None:
    """Return a checksum that distinguishes texts with the same id, or None if ids are unique."""
    ids = documents.select(F.col("doc_id").cast("long").alias("doc_id")).dropna()
    has_unique_ids = ids.groupBy("doc_id").count().where("count > 1").isEmpty()
    return None if has_unique_ids else F.hash(text_or_empty())


def _encode_texts(documents: DataFrame, checksum: Column | None) -> DataFrame:
    """Return one row per text with its `codes`, word count (`words`) and shuffle round (`turn`)."""

    def encode_words(texts: pa.Array) -> pa.Array:
        words = hash_words(texts)
        return words.with_values(words.values.astype(CODE)).to_binary()

    texts = documents.where("doc_id IS NOT NULL").select(
        F.col("doc_id").cast("long").alias("doc_id"),
        (F.lit(0) if checksum is None else checksum).alias("checksum"),
        sliced_udf(encode_words, "binary")(text_or_empty()).alias("codes"),
    )
    texts = texts if checksum is None else texts.distinct()
    return texts.withColumns(
        {"words": _word_count(), "turn": _hash_partition_id("doc_id", TURNS)}
    )


def _hash_partition_id(key: str, parts: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(parts))


def _word_count() -> Column:
    return (F.length("codes") / CODE.itemsize).cast("int")


def _seeds_from_table(grams: pa.RecordBatch) -> Group:
    return {name: grams[name].to_numpy() for name in grams.column_names}


def _build_gram_seeds(
    excerpts: pa.RecordBatch, size: int, among: str | None = None
) -> Group:
    """Build a seed per `size`-word n-gram, salted to match only within the same `among` value."""
    ngrams = hash_all_ngrams(unpack_codes(excerpts["codes"]), size)
    seeds = {
        name: excerpts[name].to_numpy().repeat(ngrams.lengths)
        for name in (*TEXT_KEYS, "start")
    }
    salts = mix64(excerpts[among].to_numpy()).repeat(ngrams.lengths) if among else 0
    return seeds | {
        "seed": ngrams.values + salts,
        "start": seeds["start"] + ngrams.positions,
    }


def _build_pair_seeds(texts: pa.RecordBatch) -> Group:
    packed = Ragged.of_bytes(texts["pairs"])
    pairs = Ragged(
        packed.values.view(PAIR_DTYPE), packed.offsets // PAIR_DTYPE.itemsize
    )
    text_keys = {
        name: texts[name].to_numpy().repeat(pairs.lengths) for name in TEXT_KEYS
    }
    return text_keys | {name: pairs.values[name] for name in PAIR_DTYPE.names}


def _sum_counts(df: DataFrame, count: Column) -> int:
    return int(df.agg(F.sum(count)).first()[0] or 0)


def _build_union_schema(kinds: Sequence[str]) -> tuple[str, pa.Schema]:
    """Build matching Spark and Arrow schemas with one struct column per row kind."""
    schema = StructType()
    for kind in kinds:
        schema.add(kind, StructType.fromDDL(_KINDS[kind]))
    return schema.simpleString(), to_arrow_schema(schema)


def _to_union_batches(
    parts: Iterable[Rows], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Convert rows to union-schema batches. Each row fills its kind's struct; the rest are null."""
    for kind, columns in parts:
        fields = schema.field(kind).type
        if num_rows := len(columns["doc_id"]):
            kind_struct = record(
                **{
                    field.name: pa.array(columns[field.name], field.type)
                    for field in fields
                }
            )
            structs = [
                kind_struct if field.name == kind else pa.nulls(num_rows, field.type)
                for field in schema
            ]
            yield pa.record_batch(structs, schema=schema)


def _select_kind(union_df: DataFrame, kind: str) -> DataFrame:
    return union_df.where(f"{kind}.doc_id IS NOT NULL").select(f"{kind}.*")


def _build_alignment_requests(
    pieces: Group, size: int, min_seeds: int, margin: int
) -> Rows:
    """Build requests to align texts with the sources of their matched runs."""
    ranges, chains = shared_runs.group_nearby_matches(pieces, size, min_seeds)
    return "request", ranges | {
        "margin": np.full(len(chains), margin),
        "chain": chains.to_binary(),
    }


def _build_self_alignment_requests(pieces: Group, min_words: int) -> Rows:
    """Build a zero-margin request for each ambiguous range, with the text as its own source."""
    ranges = np.array(
        list(shared_runs.find_ambiguous_ranges(pieces, min_words)), np.int64
    ).reshape(-1, 4)
    names = *TEXT_KEYS, "start", "end", *SOURCE_KEYS, "source_start", "source_end"
    defaults = {"margin": [0] * len(ranges), "chain": [b""] * len(ranges)}
    return "request", dict(zip(names, [*ranges.T, *ranges.T])) | defaults


class _SeedSource(NamedTuple):
    """Input `rows` grouped by text, a `read` function to extract seeds, and their max count, `most`."""

    rows: DataFrame
    read: Callable[[pa.RecordBatch], Group]
    most: int

    @classmethod
    def of_excerpts(
        cls, excerpts: DataFrame, size: int, among: str | None = None
    ) -> Self:
        excerpts_by_text = excerpts.repartition(*TEXT_KEYS).sortWithinPartitions(
            *TEXT_KEYS
        )
        read_seeds = partial(_build_gram_seeds, size=size, among=among)
        return cls(excerpts_by_text, read_seeds, _sum_counts(excerpts, _word_count()))


class _PassageSearch:
    """Seed-and-extend passage search over the materialized output of `_encode_texts`."""

    def __init__(self, texts: DataFrame, config: MatchConfig, staging: Staging):
        self._texts = texts
        self._matching = config
        self._staging = staging
        self._words = _sum_counts(texts, F.col("words"))
        self._turns = TURNS if self._words > SMALL_CORPUS_WORDS else 1

    def passages(self) -> Iterator[DataFrame]:
        """Yield the passages from each pass, until no alignment needs a wider margin."""
        with Staging(self._texts.sparkSession) as fetch_staging:
            request_dfs = self._with_sources(
                self._first_requests(fetch_staging), self._turns, fetch_staging
            )
            ambiguous_ranges = union_by_name(request_dfs).where("margin = 0")
            yield self._exact_passages(
                ambiguous_ranges.selectExpr(
                    *TEXT_KEYS, "start", "source_codes AS codes"
                )
            )
            results = self._compared(
                request_dfs, self._turns, fetch_staging, with_flanks=True
            )

        retries = [self._among_later_holders(_select_kind(results, "flank"))]
        while True:
            yield _select_kind(results, "passage")
            widened_requests = _select_kind(results, "request").withColumn(
                "margin", F.col("margin") * _GROWTH
            )
            requests = union_by_name([widened_requests, *retries])
            retries = []
            if not (num_requests := requests.count()):
                return
            num_rounds = 1 if num_requests <= FEW_REQUESTS else self._turns
            with Staging(self._texts.sparkSession) as fetch_staging:
                request_dfs = self._with_sources(requests, num_rounds, fetch_staging)
                results = self._compared(request_dfs, num_rounds, fetch_staging)

    def _turns_for(self, num_seeds: int) -> int:
        """Return the number of shuffle rounds, using fewer when seeds are sparse in the corpus."""
        return min(_WORDS_PER_SEED * num_seeds // max(self._words, 1) + 1, self._turns)

    def _told(self, seeds: _SeedSource, staging: Staging) -> DataFrame:
        num_rounds = self._turns_for(seeds.most)
        return first_holders.exchange(
            seeds.rows, seeds.read, seeds.most, num_rounds, staging
        )

    @staticmethod
    def _from_anchors(
        anchor_messages: DataFrame,
        build_rows: Callable[[Group], Iterable[Rows]],
        kinds: Sequence[str],
    ) -> DataFrame:
        """Map the anchors of each block of complete texts to union-schema rows with `build_rows`."""
        schema, arrow_schema = _build_union_schema(kinds)

        def process_block(messages: Group) -> Iterable[pa.RecordBatch]:
            anchors = first_holders.anchors(messages, with_sole=True)
            return (
                _to_union_batches(build_rows(anchors), arrow_schema)
                if len(anchors["start"])
                else ()
            )

        return map_groups_to_batches(anchor_messages, ["block"], process_block, schema)

    def _from_seeds(
        self,
        seeds: _SeedSource,
        build_rows: Callable[[Group], Iterable[Rows]],
        kinds: Sequence[str],
        staging: Staging,
    ) -> DataFrame:
        """Match seeds to their first occurrences and materialize the output of `_from_anchors`."""
        num_rounds = self._turns_for(seeds.most)
        with Staging(self._texts.sparkSession) as exchange_staging:
            anchor_messages = self._told(seeds, exchange_staging)
            round_dfs = (
                anchor_messages.where(_hash_partition_id("block", num_rounds) == i)
                for i in range(num_rounds)
            )
            return union_by_name(
                [
                    staging.pin(self._from_anchors(df, build_rows, kinds))
                    for df in round_dfs
                ]
            )

    def _first_requests(self, staging: Staging) -> DataFrame:
        """Build the initial requests from single seeds, paired seeds and ambiguous ranges."""
        config = self._matching
        size = self._matching.seed_words
        min_words = self._matching.min_words

        def process_ngram_anchors(anchors: Group) -> Iterator[Rows]:
            runs = shared_runs.merged(anchors, size)
            exclusive_ids = shared_runs.find_exclusive_ngrams(anchors, size)
            yield _build_alignment_requests(runs, size, config.min_seeds, min_words)
            yield _build_self_alignment_requests(runs, min_words)
            if pairs_by_text := dict(
                shared_runs.build_paired_seeds(runs, size, min_words, exclusive_ids)
            ):
                yield "paired", dict(
                    zip(TEXT_KEYS, zip(*pairs_by_text)),
                    pairs=list(pairs_by_text.values()),
                )

        def process_pair_anchors(anchors: Group) -> Iterator[Rows]:
            yield _build_alignment_requests(
                shared_runs.merged(anchors, size), size, 1, min_words
            )

        with Staging(self._texts.sparkSession) as seed_staging:
            ngrams_df = repeated_grams(self._texts, size, seed_staging)
            ngram_seeds = _SeedSource(ngrams_df, _seeds_from_table, self._words)
            ngram_results = self._from_seeds(
                ngram_seeds, process_ngram_anchors, ["request", "paired"], seed_staging
            )
            pairs_df = _select_kind(ngram_results, "paired")
            num_pairs = _sum_counts(pairs_df, F.length("pairs")) // PAIR_DTYPE.itemsize
            pair_seeds = _SeedSource(pairs_df, _build_pair_seeds, num_pairs)
            pair_requests = _select_kind(
                self._from_seeds(
                    pair_seeds, process_pair_anchors, ["request"], staging
                ),
                "request",
            )
            return staging.pin(_select_kind(ngram_results, "request")).union(
                pair_requests
            )

    def _among_later_holders(self, flanks: DataFrame) -> DataFrame:
        """Build alignment requests between texts that failed to align with the same source.

        Flanks are much smaller than their seeds, so only those of skewed sources are expanded into
        seeds before the shuffle.
        """
        config = self._matching
        size = _FLANK_SEED_WORDS
        num_words = _sum_counts(flanks, _word_count())

        def find_bucket_anchors(bucket_flanks: Group) -> Group:
            seeds = _build_gram_seeds(
                pa.record_batch(bucket_flanks), size, among="source_id"
            )
            return first_holders.find_local_anchors(seeds)

        def build_requests(anchors: Group) -> Iterator[Rows]:
            runs = shared_runs.merged(anchors, size)
            yield _build_alignment_requests(
                runs, size, config.min_seeds, config.min_words
            )

        with Staging(self._texts.sparkSession) as exchange_staging:
            source_sizes = flanks.groupBy("source_id").agg(
                F.sum(_word_count()).alias("words")
            )
            skewed_sources = F.broadcast(
                exchange_staging.pin(source_sizes.where(F.col("words") > CROWD_WORDS))
            )
            bucket = _hash_partition_id(
                "source_id", num_words // first_holders.BUCKET_SEEDS + 1
            )
            unskewed_flanks = flanks.join(
                skewed_sources, "source_id", "left_anti"
            ).withColumn("bucket", bucket)
            anchor_messages = first_holders.pack_anchors_by_text(
                unskewed_flanks, "bucket", find_bucket_anchors, num_words
            )
            if not skewed_sources.isEmpty():
                skewed_flanks = flanks.join(skewed_sources, "source_id", "left_semi")
                responses = self._told(
                    _SeedSource.of_excerpts(skewed_flanks, size, among="source_id"),
                    exchange_staging,
                )
                skewed_messages = first_holders.pack_anchors_by_text(
                    responses, "block", first_holders.anchors, num_words
                )
                anchor_messages = anchor_messages.union(skewed_messages)
            results = self._staging.pin(
                self._from_anchors(anchor_messages, build_requests, ["request"])
            )
        return _select_kind(results, "request")

    def _with_excerpts(
        self, requests: DataFrame, names: Sequence[str], prefix: str, num_rounds: int
    ) -> Iterator[DataFrame]:
        """Yield each round's requests with text excerpts attached, using `names` as the join keys."""
        start = F.col(f"{prefix}start")
        end = F.col(f"{prefix}end")
        margin = F.col("margin")
        codes_col = f"{prefix}codes"
        byte_offset = F.greatest(start - margin, F.lit(0)) * CODE.itemsize
        excerpt = F.substring(
            codes_col, byte_offset + 1, (end + margin) * CODE.itemsize - byte_offset
        )
        texts = self._texts.select(*TEXT_KEYS, "codes", "turn").toDF(
            *names, codes_col, "turn"
        )
        salted_join = SaltedJoin(
            requests, names, [*TEXT_KEYS, *SOURCE_KEYS, "start", "source_start"]
        )
        requested_ids = F.broadcast(requests.select(names[0]).distinct())
        for round_id in range(num_rounds):
            in_round = F.col("turn") == round_id
            round_texts = (
                texts.where(in_round)
                if num_rounds > 1
                else texts.join(requested_ids, names[0], "left_semi")
            )
            joined = salted_join.join(
                requests.where(in_round), round_texts.drop("turn").hint("merge")
            )
            yield joined.withColumn(codes_col, excerpt).drop("turn")

    def _with_sources(
        self, requests: DataFrame, num_rounds: int, staging: Staging
    ) -> list[DataFrame]:
        """Add `source_codes` to the requests and materialize them, partitioned by the text's `turn`."""
        requests = requests.withColumn(
            "turn", _hash_partition_id("source_id", num_rounds)
        )
        return [
            staging.pin(
                round_df.withColumn("turn", _hash_partition_id("doc_id", num_rounds)),
                "turn",
            )
            for round_df in self._with_excerpts(
                requests, SOURCE_KEYS, "source_", num_rounds
            )
        ]

    def _compared(
        self,
        request_dfs: list[DataFrame],
        num_rounds: int,
        fetch_staging: Staging,
        with_flanks: bool = False,
    ) -> DataFrame:
        """Run `compare` on the requests from `_with_sources`, releasing them after each round.

        Requests are shuffled to their texts, so the texts' own excerpts are never stored or shuffled.
        """
        config, (schema, arrow_schema) = self._matching, _build_union_schema(
            ["passage", "flank", "request"]
        )

        def compare_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return _to_union_batches(
                compare(batches, config, with_flanks), arrow_schema
            )

        requests = union_by_name(request_dfs).where("margin > 0")
        results = []
        for round_id, round_df in enumerate(
            self._with_excerpts(requests, TEXT_KEYS, "", num_rounds)
        ):
            results.append(
                self._staging.pin(map_batches(round_df, compare_batches, schema))
            )
            for request_df in request_dfs:
                fetch_staging.release(request_df, turn=round_id)
        return union_by_name(results)

    def _exact_passages(self, ambiguous_excerpts: DataFrame) -> DataFrame:
        size = self._matching.min_words

        def build_passages(anchors: Group) -> Iterator[Rows]:
            runs = shared_runs.filter_cross_text_matches(
                shared_runs.merged(anchors, size)
            )
            runs["end"] = runs["start"] + runs["length"]
            runs["source_end"] = runs["source_start"] + runs["length"]
            yield "passage", runs | {"edits": np.zeros_like(runs["length"])}

        with Staging(self._texts.sparkSession) as exchange_staging:
            seeds = _SeedSource.of_excerpts(
                exchange_staging.pin(ambiguous_excerpts), size
            )
            results = self._from_seeds(
                seeds, build_passages, ["passage"], self._staging
            )
        return _select_kind(results, "passage")


def _find_minimal_cover(found: Group) -> Iterator[tuple]:
    """Return the smallest subset of one text's passages that covers the same words."""
    tiebreakers = (
        found[name] for name in ("source_end", "source_start", "source_id", "edits")
    )
    starts = found["start"].tolist()
    ends = found["end"].tolist()
    selected = []
    for i in np.lexsort((*tiebreakers, -found["end"], found["start"])).tolist():
        if not selected or ends[i] > ends[selected[-1]]:
            if len(selected) > 1 and starts[i] <= ends[selected[-2]]:
                selected.pop()
            selected.append(i)
    return zip(*(column[selected].tolist() for column in found.values()))


def _find_passages(
    documents: DataFrame, checksum: Column | None, config: MatchConfig
) -> DataFrame:
    with releasing_shuffles(documents.sparkSession), Staging(
        documents.sparkSession
    ) as staging:
        texts = staging.pin(_encode_texts(documents, checksum), "turn")
        passages = union_by_name(_PassageSearch(texts, config, staging).passages())
        return save_result(
            per_group(passages, TEXT_KEYS, _find_minimal_cover, _KINDS["passage"]),
            "passages",
        )


def find_repeated_passages(
    documents: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return one row per passage in `doc_id` that duplicates one in an earlier `source_id`.

    `start`, `end`, `source_start` and `source_end` are zero-based word offsets with exclusive ends,
    and `edits` is the number of differing words. Every exact duplicate of `min_words` words is
    covered. A near duplicate is covered if its source has the first occurrence of `min_seeds` of
    its seeds, of a seed pair, or of the words around a part that occurred earlier. Overlapping
    passages are reduced to a minimal cover, with ties broken by fewest edits, then lowest source id.

    Words are split on ASCII whitespace and compared with A-Z lowercased. Null or empty texts and
    rows with a null id are skipped. Texts are never truncated. Duplicate rows count as one
    document, and repeats within a document are not reported. Other columns are ignored.
    See also `releasing_shuffles`.
    """
    return _find_passages(documents, _checksum(documents), config).drop("checksum")


def remove_repeated_passages(
    documents: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Remove repeated passages and their trailing whitespace from `text`.

    All rows and columns are preserved. See `find_repeated_passages` for the matching rules.
    """
    cuts_col = unique_column_name("cuts")
    checksum = _checksum(documents)

    def build_join_key(checksum: Column | None) -> Column:
        key_parts = F.col("doc_id").cast("long"), (
            F.lit(0) if checksum is None else checksum
        )
        return digest_of(F.concat_ws(":", *key_parts)).alias("digest")

    def to_code_point_spans(words: Column) -> Column:
        return F.transform(
            cuts_col,
            lambda cut: words[cut.start].withField("end", words[cut.end - 1].end),
        )

    cuts_by_text = _find_passages(documents, checksum, config).groupBy(
        build_join_key(F.col("checksum"))
    )
    cuts_by_text = cuts_by_text.agg(
        F.sort_array(F.collect_list(F.struct("start", "end"))).alias(cuts_col)
    )
    joined = join_by_digest(
        documents, save_result(cuts_by_text, "cuts"), digest=build_join_key(checksum)
    )
    spans = F.when(
        F.size(cuts_col) > 0,
        bind(matches(F.col("text"), r"\S+\s*"), to_code_point_spans),
    )
    return joined.withColumn(
        "text", replace_spans(F.col("text"), spans, lambda _: F.lit(""))
    ).drop(cuts_col)
