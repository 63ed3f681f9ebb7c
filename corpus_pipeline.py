"""Corpus preprocessing pipeline: filter, deduplicate, decontaminate, mask and tokenize.

Each stage takes the session, the previous stage's output and the input table directory. All stages
but the last preserve their input columns. See each operator's docstring for how it handles null or
empty text, duplicate rows and extra columns. Empty input produces empty output.
"""

import argparse
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from papertrends import workspace
from papertrends.llm.corpus import read_table
from papertrends.llm.decontamination import decontaminate
from papertrends.llm.near_dedup import drop_near_duplicates
from papertrends.llm.piece_coding import encode
from papertrends.llm.quality import filter_quality
from papertrends.llm.queries import MIN_QUALITY, load_piece_model, build_quality_model
from papertrends.llm.secret_scan import mask_secrets
from papertrends.session import build_session


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter with a quality classifier trained on `labels`. Keep all documents if unlabelled."""
    return filter_quality(docs, build_quality_model(docs, sf_dir), MIN_QUALITY)


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster (80% five-word shingle overlap)."""
    return drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a word 10-gram of a `benchmark` item, or a whole shorter item."""
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def mask_credentials(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask secrets in the text and recompute `n_chars`. No documents are dropped."""
    masked_df = mask_secrets(docs)
    if "n_chars" not in docs.columns:
        return masked_df
    length = F.length("text").cast(docs.schema["n_chars"].dataType)
    return masked_df.withColumn("n_chars", F.coalesce(length, "n_chars"))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add each document's SentencePiece token ids, token count and round-trip check result."""
    return encode(docs, load_piece_model())


STAGES = [
    ("quality", keep_good_quality),
    ("near_dedup", keep_one_of_near_copies),
    ("decontamination", drop_contaminated),
    ("secrets", mask_credentials),
    ("sentencepiece", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each stage's output to shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    *cleaning_stages, (_, final_stage) = STAGES
    with workspace.Staging(spark) as staging:
        for _, stage in cleaning_stages:
            docs = staging.pin(stage(spark, docs, sf_dir))
        return workspace.save_result(final_stage(spark, docs, sf_dir), "corpus")


def run_with_checkpoints(
    spark: SparkSession, sf_dir: str, folder: str
) -> dict[str, str]:
    """Like `run`, but checkpoint each stage in `folder` and return the table paths by stage.

    A stage is complete once its `<stage>.done` marker points to its table. An interrupted run
    resumes after the last completed stage, so use a different folder for different inputs.
    """
    docs = read_table(spark, sf_dir, "documents")
    table_paths = {}
    for name, stage in STAGES:
        marker_path = f"{folder}/{name}.done"
        if not workspace.path_exists(spark, marker_path):
            attempt_dir = f"{name}-{uuid.uuid4().hex}"
            stage(spark, docs, sf_dir).write.parquet(f"{folder}/{attempt_dir}")
            workspace.write_file_atomically(spark, marker_path, attempt_dir)
        table_paths[name] = f"{folder}/{workspace.read_small_file(spark, marker_path)}"
        docs = spark.read.parquet(table_paths[name])
    return table_paths


def main() -> None:
    """Run the pipeline from the command line and print each stage's output row count."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--input", required=True, help="folder of documents, labels and benchmark"
    )
    parser.add_argument(
        "--to", required=True, help="shared folder for the stages' tables"
    )
    options = parser.parse_args()
    spark = build_session()
    for name, path in run_with_checkpoints(spark, options.input, options.to).items():
        print(name, spark.read.parquet(path).count(), path, sep="\t")


if __name__ == "__main__":
    main()
