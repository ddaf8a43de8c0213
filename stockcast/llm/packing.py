"""Pack documents into fixed-length training sequences by concatenating and splitting their token ids.

The first pass tokenises each document and stages its ids with their partition-local offset. A prefix sum of
the per-partition token counts gives each partition's start offset. The second pass adds the two to get global
offsets and splits documents at sequence boundaries. Neither pass shuffles token ids.
"""

from collections.abc import Iterator
from functools import partial
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockcast.errors import ConfigurationError
from stockcast.functions.logic import array_literal
from stockcast.llm.columns import text_or_empty
from stockcast.llm.tokenising import ID_BYTES, TokenIdEncoder, pack_ids
from stockcast.llm.workers import cache_per_worker, slice_batch
from stockcast.runtime import stage_to_parquet
from stockcast.schemas import LONG


def pack_documents(
    docs: DataFrame, tokenizer_path: str, end_id: int, length: int = 2048
) -> DataFrame:
    """Split documents into pieces that fill sequences of ``length`` tokens; only the last sequence can be short.

    ``end_id`` is appended to each document's token ids, so null or empty text produces one token. All rows are
    packed in input partition order, including those with a null or duplicate ``doc_id``.

    Returns:
        One boundary record per piece: ``doc_id``, ``start`` (token offset in the document), ``length``,
        ``doc_tokens``, ``sequence_id``, ``offset`` (in the sequence), and the piece's ``ids`` as
        little-endian unsigned 32-bit integers.
    """
    if length < 1:
        raise ConfigurationError("the sequence length must be at least 1")
    tokenised_df = stage_to_parquet(
        _tokenise_documents(docs, tokenizer_path, end_id), "tokenised"
    )
    partition_totals = dict(
        tokenised_df.groupBy("part").agg(F.sum("doc_tokens")).collect()
    )
    partition_offsets = list(
        accumulate(
            (
                partition_totals.get(partition_id, 0)
                for partition_id in range(max(partition_totals, default=0))
            ),
            initial=0,
        )
    )
    with_offsets_df = tokenised_df.withColumn(
        "begin",
        array_literal(partition_offsets, LONG)[F.col("part")] + F.col("local_offset"),
    )

    doc_start = F.col("begin")
    doc_end = F.col("begin") + F.col("doc_tokens")
    sequence_starts = F.sequence(
        doc_start - doc_start % length, doc_end - 1, F.lit(length).cast("long")
    )
    piece_start = F.greatest(doc_start, "window")
    piece_end = F.least(doc_end, F.col("window") + length)
    offset_in_doc = piece_start - doc_start
    piece_length = piece_end - piece_start
    return with_offsets_df.withColumn("window", F.explode(sequence_starts)).select(
        "doc_id",
        offset_in_doc.alias("start"),
        piece_length.alias("length"),
        "doc_tokens",
        F.expr(f"window div {length}").alias("sequence_id"),
        (piece_start - F.col("window")).alias("offset"),
        F.col("ids")
        .substr(
            (offset_in_doc * ID_BYTES + 1).cast("int"),
            (piece_length * ID_BYTES).cast("int"),
        )
        .alias("ids"),
    )


def assemble_sequences(
    pieces_df: DataFrame, pad_id: int, length: int = 2048
) -> DataFrame:
    """Aggregate pieces into rows of ``sequence_id``, ``n_tokens``, packed ``ids`` and their ``boundaries``.

    A short sequence is padded to ``length``, unless its own length is a power of two.
    """
    boundary_fields = ("offset", "doc_id", "start", "length")
    sorted_pieces = F.sort_array(F.collect_list(F.struct(*boundary_fields, "ids")))
    sequences_df = pieces_df.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_pieces.alias("pieces")
    )
    ids = F.aggregate(
        "pieces", F.lit(b""), lambda acc, piece: F.concat(acc, piece["ids"])
    )
    padded_ids = F.rpad(ids, length * ID_BYTES, F.lit(pack_ids([pad_id])))
    return sequences_df.select(
        "sequence_id",
        "n_tokens",
        F.when(F.bit_count("n_tokens") == 1, ids).otherwise(padded_ids).alias("ids"),
        F.transform("pieces", lambda piece: piece.dropFields("ids")).alias(
            "boundaries"
        ),
    )


def _tokenise_documents(docs: DataFrame, tokenizer_path: str, end_id: int) -> DataFrame:
    get_encoder = cache_per_worker(
        docs.sparkSession,
        partial(TokenIdEncoder, Path(tokenizer_path).read_text("utf-8")),
    )
    end_id_bytes = pack_ids([end_id])
    column_names = ["doc_id", "ids", "doc_tokens", "local_offset"]

    def tokenise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        running_offset = 0
        for batch in batches:
            for row_slice in slice_batch(batch["text"]):
                ids = [
                    get_encoder().encode(text) + end_id_bytes
                    for text in batch["text"][row_slice].to_pylist()
                ]
                token_counts = np.fromiter(map(len, ids), np.int64) // ID_BYTES
                offsets = running_offset + np.cumsum(token_counts) - token_counts
                running_offset += int(token_counts.sum())
                yield pa.record_batch(
                    [
                        batch["doc_id"][row_slice],
                        pa.array(ids, pa.binary()),
                        token_counts,
                        offsets,
                    ],
                    column_names,
                )

    texts_df = docs.select(
        F.col("doc_id").cast("long"), text_or_empty().cast("binary").alias("text")
    )
    tokenised_df = texts_df.mapInArrow(
        tokenise, "doc_id long, ids binary, doc_tokens long, local_offset long"
    )
    return tokenised_df.withColumn("part", F.spark_partition_id())
