"""Predefined queries that run each operator with production settings on a full table in a data directory.

Large outputs are replaced with digests so that runs are cheap to compare.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockcast.llm.columns import text_or_empty
from stockcast.llm.embedding_dedup import SearchConfig, find_near_duplicate_vectors
from stockcast.llm.line_dedup import remove_duplicate_chunks
from stockcast.llm.packing import pack_documents
from stockcast.llm.quality_classifier import fit_classifier, score_documents
from stockcast.llm.quality_rules import evaluate_quality_rules
from stockcast.llm.secret_scan import BASE_KINDS, find_secrets
from stockcast.llm.sentence_pieces import round_trip
from stockcast.llm.sharding import assign_shards, stored_size
from stockcast.llm.simhash import find_near_duplicates
from stockcast.llm.token_counts import WordPieces, count_tokens
from stockcast.llm.workers import resolve_tokenizer_path

PIECE_MODEL = "piece_bpe_32k.model"
PACKING_TOKENIZER = "word_bpe_49k.json"
END_ID = 1
SEQUENCE_LENGTH = 2048
SHINGLE_WORDS = 3
MAX_BIT_DISTANCE = 3
MIN_COSINE = 0.95
MIN_QUALITY_SCORE = 0.3
N_FOLDS = 5
N_SHARDS = 40


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a quality classifier trained with one fifth of the ids held out."""
    is_held_out = F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % N_FOLDS == 0, F.lit(False)
    )
    docs = read_table(spark, data_dir)
    ensemble = fit_classifier(
        docs, read_table(spark, data_dir, "labels").filter(~is_held_out)
    )
    prediction = (F.col("score") >= MIN_QUALITY_SCORE).cast("int")
    scored_df = score_documents(docs, ensemble)
    return scored_df.select(
        "doc_id", is_held_out.alias("held_out"), "score", prediction.alias("predicted")
    )


def word_piece_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's greedily matched word pieces, words and unknown words."""
    vocabulary = WordPieces.of_sentencepiece(resolve_tokenizer_path(PIECE_MODEL))
    return count_tokens(read_table(spark, data_dir), vocabulary).select(
        "doc_id", "n_tokens", "n_words", "n_unknown"
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the training sequences and a checksum of its token ids."""
    return training_pieces(read_table(spark, data_dir)).drop("ids")


def training_pieces(docs: DataFrame) -> DataFrame:
    """Pack ``docs`` and return the same columns as :func:`packed_pieces`, followed by the token ``ids``."""
    pieces_df = pack_documents(
        docs, resolve_tokenizer_path(PACKING_TOKENIZER), END_ID, SEQUENCE_LENGTH
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces_df.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans as ``kind:start:end``, with counts and a digest for ``BASE_KINDS``."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        entries = F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return F.array_join(entries, ",")

    return find_secrets(read_table(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in BASE_KINDS
        ),
        F.sha2(format_spans(filter_by_kind(*BASE_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
        F.array_max("secrets.guess_bits").alias("max_guess_bits"),
    )


def sentence_piece_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece token count and digests of its token ids and decoded text."""
    return round_trip(
        read_table(spark, data_dir), resolve_tokenizer_path(PIECE_MODEL)
    ).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with duplicate chunks of lines removed, and the removed byte ranges."""
    removed_bytes = F.aggregate(
        "removed", F.lit(0), lambda total, span: total + span["end"] - span["start"]
    )
    return remove_duplicate_chunks(
        read_table(spark, data_dir).select("doc_id", "text"), report=True
    ).select(
        "doc_id",
        "text",
        F.size("removed").cast("long").alias("n_removed_chunks"),
        removed_bytes.cast("long").alias("n_removed_bytes"),
        "removed",
    )


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint in hex and the smallest id in its near-duplicate component."""
    components_df = find_near_duplicates(
        read_table(spark, data_dir), SHINGLE_WORDS, MAX_BIT_DISTANCE
    )
    return components_df.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def embedding_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's near-duplicate count, its connected component, and whether it is retained."""
    return find_near_duplicate_vectors(
        read_table(spark, data_dir, "embeddings"), SearchConfig(MIN_COSINE)
    )


def quality_rule_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text counts, ``kept`` flag, and document-level and host-level rule results."""
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    result_columns = [
        "base_failed",
        "kept",
        "rule_failed",
        "host_failure_rate",
        "host_rejected",
    ]
    return evaluate_quality_rules(read_table(spark, data_dir)).select(
        "doc_id", *count_columns, *result_columns
    )


def shard_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to byte-balanced shards partitioned by language, source and size, co-locating duplicates."""
    text = text_or_empty()
    derived_columns = [
        stored_size().alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.xxhash64(text).alias("content"),
    ]
    metadata_df = read_table(spark, data_dir).select(
        "doc_id", "lang", "source", *derived_columns
    )
    return assign_shards(
        metadata_df,
        ["lang", "source", F.log("size")],
        N_SHARDS,
        size=F.col("size"),
        group="content",
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
