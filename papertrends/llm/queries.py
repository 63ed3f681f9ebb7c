"""Queries that apply each corpus operator to a full input table and return compact per-row results."""

import os
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from papertrends.llm import (
    collocations,
    decontamination,
    embedding_dedup,
    language_model,
    mixing,
    near_dedup,
    personal_data,
    piece_coding,
    quality,
    secret_scan,
    sharding,
    substring_dedup,
)
from papertrends.llm.corpus import read_table, text_or_empty
from papertrends.llm.piece_model import PieceModel, read_piece_model
from papertrends.llm.spans import SpanPattern
from papertrends.workspace import save_result

PIECE_MODEL_FILE = "piece_bpe_32k.model"
SHARDS = 16
MIN_QUALITY = 0.3


def load_piece_model(tokenizer_dir: str | None = None) -> PieceModel:
    """Load the corpus's SentencePiece model from `tokenizer_dir`, which defaults to $TOKENIZER_DIR."""
    return read_piece_model(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], PIECE_MODEL_FILE)
    )


def _in_fold(fold: int, n_folds: int) -> Column:
    """Return whether a row's `doc_id` hashes to `fold`. Rows with a null id belong to no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def build_quality_model(documents: DataFrame, data_dir: str) -> quality.QualityModel:
    """Train the quality classifier, holding out a fifth of the labels for evaluation."""
    labels = read_table(documents.sparkSession, data_dir, "labels")
    return quality.train_quality_model(documents, labels.where(~_in_fold(0, 5)))


def _build_span_report(
    scanned: DataFrame, patterns: Sequence[SpanPattern]
) -> DataFrame:
    """Return each document's counts and checksum of pattern spans, plus a list of all its spans."""

    def format_spans(spans: Column) -> Column:
        entries = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(entries, ",")

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    kinds = [pattern.kind for pattern in patterns]
    return scanned.select(
        "doc_id",
        *(F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}") for kind in kinds),
        F.sha2(format_spans(filter_spans(*kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece token ids and whether they decode back to its text."""
    encoded = piece_coding.encode(
        read_table(spark, data_dir, "documents"), load_piece_model()
    )
    return encoded.select("doc_id", "n_tokens", "token_ids", "round_trip")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the spans of personal identifiers, and of terms that reveal them, in each document."""
    sanitised = personal_data.sanitise(read_table(spark, data_dir, "documents"))
    return _build_span_report(sanitised, personal_data.PATTERNS)


def shard_placement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot, and its shard after one more is added to the tree."""
    doc_sizes = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (F.octet_length(text_or_empty()).cast("long") + 1).alias("size"),
        F.crc32(text_or_empty()).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    shard_after_resize = sharding.shard_of(
        F.col("doc_id"), sharding.regular_tree(SHARDS + 1)
    )
    assigned = sharding.assign_shards(doc_sizes, sharding.regular_tree(SHARDS))
    return assigned.withColumn("grown_shard", shard_after_resize)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the passages of at least 50 words that are duplicated from an earlier document."""
    passages = substring_dedup.find_repeated_passages(
        read_table(spark, data_dir, "documents")
    )
    return passages.withColumnRenamed("source_id", "source_doc_id")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of good quality and whether it meets `MIN_QUALITY`."""
    documents = read_table(spark, data_dir, "documents")
    return quality.score_quality(
        documents, build_quality_model(documents, data_dir)
    ).select(
        "doc_id",
        _in_fold(0, 5).alias("held_out"),
        "score",
        (F.col("score") >= MIN_QUALITY).cast("int").alias("predicted"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap benchmark passages and summarise the matched items."""
    tables = (
        read_table(spark, data_dir, table) for table in ("documents", "benchmark")
    )
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return decontamination.mark_contamination(*tables).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log probability under a corpus model trained with a seventh held out."""
    documents = read_table(spark, data_dir, "documents")
    held_out = _in_fold(2, 7)
    model = language_model.train_language_model(documents.where(~held_out))
    return language_model.score_documents(documents, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.total).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's near-duplicate count, connected component and whether it is kept."""
    linked = embedding_dedup.link_embeddings(read_table(spark, data_dir, "embeddings"))
    return linked.select("vec_id", "n_links", "component_id", "kept")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's component and `kept` flag at 85% Jaccard similarity of 3-word shingles."""
    config = near_dedup.SimilarityConfig(shingle_words=3, min_percent=85)
    marked = near_dedup.mark_near_duplicates(
        read_table(spark, data_dir, "documents"), config
    )
    return marked.select("doc_id", "n_shingles", "component_id", "kept")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the spans of credentials in each document."""
    scanned = secret_scan.scan_secrets(read_table(spark, data_dir, "documents"))
    return _build_span_report(scanned, secret_scan.PATTERNS)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document, cycling source weights 1, 2 and 3."""
    annotated = mixing.with_size_and_quality(read_table(spark, data_dir, "documents"))
    doc_stats = save_result(
        annotated.select("doc_id", "source", "size", "quality"), "sizes"
    )
    mixed = mixing.mix(doc_stats, mixing.MixConfig(weights=(1, 2, 3)))
    return mixed.select("doc_id", "size", "source_size", "target", "taken")


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 2,000 collocations of two to four words for each language."""
    return collocations.mine_collocations(read_table(spark, data_dir, "documents"))
