"""Hash keys, bounded sampling and skew-resistant lookup joins."""

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockcast.runtime import stage_to_parquet

MAX_BROADCAST_BYTES = "spark.stockcast.llm.maxBroadcastBytes"
DEFAULT_MAX_BROADCAST_BYTES = 16 * 1024 * 1024

# A key outside the N most frequent keys accounts for at most 1/N of the rows.
_MAX_HOT_KEYS = 10_000
_BYTES_PER_FIELD = 32

_BLOCK_WORDS = 32
_BLOCK_BITS = 64 * _BLOCK_WORDS
_BLOCK_BYTES = 8 * _BLOCK_WORDS + 2 * _BYTES_PER_FIELD
_FILTER_BITS_PER_KEY = 16
_MAX_FILTER_HASHES = 4


def digest(*columns: Column | str) -> Column:
    """Hash ``columns`` into a fixed-size, non-null 128-bit key."""
    return F.struct(
        F.xxhash64(*columns).alias("high"), F.xxhash64(F.lit(1), *columns).alias("low")
    )


def bounded_sample(df: DataFrame, key: Column, n_rows: int, max_rows: int) -> DataFrame:
    """Deterministically sample at most ``max_rows`` of the ``n_rows`` input rows by hashing ``key``."""
    sample_hash = F.xxhash64(F.lit("sample"), key)
    # Pre-filter so the number of sort candidates stays small regardless of the partition count.
    fraction = (2 * max_rows + 100) / max(n_rows, 1)
    return (
        df.filter(sample_hash / 2.0**64 + 0.5 <= fraction)
        .orderBy(sample_hash)
        .limit(max_rows)
    )


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    join_key: str,
    extra_bytes: Column | None = None,
) -> DataFrame:
    """Left-join ``df`` to a staged ``lookup_df`` that is unique on ``join_key``. Keys must be non-null.

    The lookup table is broadcast if its estimated size is within ``MAX_BROADCAST_BYTES``. Otherwise, a Bloom
    filter of its keys and its rows for the hot keys are broadcast, each within that limit. Rows that have a hot
    key or are rejected by the filter skip the shuffle, and the remaining rows are shuffled without skew.

    Args:
        extra_bytes: the size of a lookup row's array and string fields, if any.
    """
    max_bytes = int(
        df.sparkSession.conf.get(MAX_BROADCAST_BYTES, str(DEFAULT_MAX_BROADCAST_BYTES))
    )
    row_bytes = (F.lit(0) if extra_bytes is None else extra_bytes) + len(
        lookup_df.columns
    ) * _BYTES_PER_FIELD
    n_keys, total_bytes, max_row_bytes = lookup_df.agg(
        F.count("*"), F.sum(row_bytes), F.max(row_bytes)
    ).first()
    if (total_bytes or 0) <= max_bytes:
        return df.join(F.broadcast(lookup_df), join_key, "left")

    df = with_bloom_filter_match(df, lookup_df, join_key, n_keys, max_bytes)
    key_counts_df = df.filter("may_match").groupBy(join_key).count()
    hot_keys_df = stage_to_parquet(
        key_counts_df.orderBy(F.desc("count"))
        .limit(min(_MAX_HOT_KEYS, max_bytes // max_row_bytes))
        .select(join_key),
        "hot_keys",
    )
    hot_lookup_df = lookup_df.join(F.broadcast(hot_keys_df), join_key, "semi")
    flagged_df = df.join(
        F.broadcast(hot_keys_df.withColumn("is_hot", F.lit(True))), join_key, "left"
    )
    needs_shuffle = F.col("may_match") & F.col("is_hot").isNull()
    map_side_df, shuffle_df = (
        flagged_df.filter(predicate).drop("may_match", "is_hot")
        for predicate in (~needs_shuffle, needs_shuffle)
    )
    return map_side_df.join(F.broadcast(hot_lookup_df), join_key, "left").unionByName(
        shuffle_df.join(lookup_df, join_key, "left")
    )


def with_bloom_filter_match(
    df: DataFrame, lookup_df: DataFrame, join_key: str, n_keys: int, max_bytes: int
) -> DataFrame:
    """Add ``may_match``, which flags rows whose key may be among the ``n_keys`` keys of ``lookup_df``.

    Uses a blocked Bloom filter (Putze, Sanders and Singler, 2007) capped at ``max_bytes``, with a minimum of one
    block. ``df`` is not shuffled. There are no false negatives; false positives increase as the filter fills up.
    """
    n_blocks = max(
        min(
            math.ceil(n_keys * _FILTER_BITS_PER_KEY / _BLOCK_BITS),
            max_bytes // _BLOCK_BYTES,
        ),
        1,
    )
    n_hashes = min(
        math.ceil(math.log(2) * n_blocks * _BLOCK_BITS / max(n_keys, 1)),
        _MAX_FILTER_HASHES,
    )
    # Cast to the lookup key's type, because equal numbers of different types hash differently.
    typed_key = F.col(join_key).cast(lookup_df.schema[join_key].dataType.simpleString())

    def hash_to_bucket(seed: int, n_buckets: int) -> Column:
        return F.pmod(F.xxhash64(F.lit(seed), typed_key), F.lit(n_buckets)).cast("int")

    bit_masks = (
        F.call_function("shiftleft", F.lit(1).cast("long"), hash_to_bucket(seed, 64))
        for seed in range(n_hashes)
    )
    filter_columns = {
        "filter_block": hash_to_bucket(-1, n_blocks),
        "filter_word": hash_to_bucket(-2, _BLOCK_WORDS),
        "filter_bits": reduce(lambda left, right: left.bitwiseOR(right), bit_masks),
    }
    word_index = F.col("filter_word")
    mask = F.col("filter_bits")
    words = F.array(
        *(F.bit_or(F.when(word_index == index, mask)) for index in range(_BLOCK_WORDS))
    )
    blocks_df = (
        lookup_df.withColumns(filter_columns)
        .groupBy("filter_block")
        .agg(words.alias("filter_words"))
    )
    joined_df = df.withColumns(filter_columns).join(
        F.broadcast(blocks_df), "filter_block", "left"
    )
    all_bits_set = F.col("filter_words")[word_index].bitwiseAND(mask).eqNullSafe(mask)
    return joined_df.withColumn("may_match", all_bits_set).drop(
        "filter_words", *filter_columns
    )
