"""Pipeline that turns raw documents into packed training sequences.

Each stage consumes the output of the previous one. All stages except the last preserve the document schema.
"""

from pyspark.sql import DataFrame, SparkSession

from stockcast.llm.line_dedup import remove_duplicate_chunks
from stockcast.llm.quality_rules import filter_by_quality_rules
from stockcast.llm.queries import (
    MAX_BIT_DISTANCE,
    SHINGLE_WORDS,
    read_table,
    training_pieces,
)
from stockcast.llm.secret_scan import mask_secrets
from stockcast.llm.simhash import deduplicate_documents
from stockcast.runtime import stage_to_parquet
from stockcast.sources import files


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule or come from a blocked host."""
    return filter_by_quality_rules(docs)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate chunks of lines, keeping the first occurrence."""
    return remove_duplicate_chunks(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document from each group of near duplicates."""
    return deduplicate_documents(docs, SHINGLE_WORDS, MAX_BIT_DISTANCE)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask every detected secret."""
    return mask_secrets(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents and split them into segments of fixed-length sequences, with token IDs and positions."""
    return training_pieces(docs)


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", drop_near_duplicates),
    ("secret_scans", redact_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, staging each output as Parquet in the shared folder."""
    docs = read_table(spark, sf_dir)
    for name, stage in STAGES:
        docs = stage_to_parquet(stage(spark, docs, sf_dir), name)
    return docs


def run_resumably(spark: SparkSession, sf_dir: str, run_folder: str) -> DataFrame:
    """Like :func:`run`, but persist stage outputs under ``run_folder`` and skip completed stages on a rerun.

    Each output is renamed into place once fully written, so the file system must support atomic renames.
    Outputs are keyed by the corpus path, size and modification time, so a changed corpus is fully reprocessed.
    Use a new ``run_folder`` after changing a stage.
    """
    docs = read_table(spark, sf_dir)
    fingerprint = files.compute_fingerprint(spark, [f"{sf_dir}/documents.parquet"])
    for name, stage in STAGES:
        output_path = f"{run_folder}/{fingerprint}/{name}"
        if not files.exists(spark, output_path):
            temp_path = files.create_temp_folder(spark, f"{output_path}-draft")
            stage(spark, docs, sf_dir).write.parquet(temp_path, "append")
            files.move_if_absent(spark, temp_path, output_path)
        docs = spark.read.parquet(output_path)
    return docs
