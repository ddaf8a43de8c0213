"""Detect near-duplicate documents using SimHash fingerprints (Charikar, 2002) and a Gray-order index.

Fingerprints are deduplicated first, so exact duplicates add no search cost. The distinct fingerprints are assigned
to buckets small enough for one task, such that every near-duplicate pair shares at least one bucket. Each bucket is
searched with a :class:`~stockcast.llm.gray_index.GrayIndex` and emits only the edges needed to connect its matches.
"""

from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from stockcast.errors import ConfigurationError
from stockcast.functions.logic import array_literal
from stockcast.llm.columns import wrap_documents, document_key, unwrap_documents
from stockcast.llm.components import EDGE_SCHEMA, Forest, label_connected_components
from stockcast.llm.gray_index import BITS, GrayIndex
from stockcast.llm.lookups import join_lookup
from stockcast.llm.workers import apply_text_udf
from stockcast.operators.panel import union_by_name
from stockcast.runtime import stage_to_parquet
from stockcast.schemas import LONG

SEED = 42
MAX_BUCKET_SIZE = 65_536

_MAX_DISTANCE = 15
_HASH_BLOCK = 65_535

# Target a bucket size this many times smaller than the maximum, so that one split usually suffices.
_HEADROOM = 64


def fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """Compute the SimHash of UTF-8 text as a signed 64-bit integer.

    The text is lowercased (A-Z only) and split on ASCII whitespace. A bit is 1 if it is set in more than half of
    the shingles' XXH64 hashes, including duplicates. Text with fewer than ``shingle_words`` words forms a single
    shingle, and text with no words hashes to 0.
    """
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), "<u8")
    ones = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), _HASH_BLOCK):
        bits = np.unpackbits(
            hashes[start : start + _HASH_BLOCK].view(np.uint8), bitorder="little"
        )
        ones += bits.reshape(-1, BITS).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * ones > len(hashes), bitorder="little").tobytes(),
        "little",
        signed=True,
    )


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    max_bucket_size: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, the smallest id in its connected component.

    All fingerprint pairs within Hamming distance ``max_distance`` are connected, with no false negatives. Null and
    empty texts have fingerprint 0 and are matched like any other. If all ids in a component are null, so is its id.

    Args:
        max_bucket_size: the maximum number of fingerprints a task indexes at once. Does not affect the result.
    """
    df = _with_representatives(docs, shingle_words, max_distance, max_bucket_size)
    return df.select(
        "doc_id",
        F.col("node").alias("fingerprint"),
        F.col("leader.doc_id").alias("component_id"),
    )


def deduplicate_documents(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    max_bucket_size: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Keep exactly one unmodified row per :func:`find_near_duplicates` component: the one with the smallest id.

    Ties between different texts with that id are broken by hash. Among rows with the same id and text, an
    arbitrary one is kept.
    """
    duplicates_df = _with_representatives(
        docs, shingle_words, max_distance, max_bucket_size
    ).filter("has_company")
    key_counts_df = duplicates_df.groupBy(
        "key", (F.col("key") == F.col("leader.key")).alias("leads")
    ).count()
    duplicate_keys_df = stage_to_parquet(
        key_counts_df.filter(~F.col("leads") | (F.col("count") > 1)).drop("count"),
        "surplus",
    )
    flagged_df = join_lookup(
        wrap_documents(docs, document_key()), duplicate_keys_df, "key"
    )
    deduplicated_df = flagged_df.filter(F.col("leads").isNull())
    if not duplicate_keys_df.filter("leads").isEmpty():
        deduplicated_df = deduplicated_df.unionByName(
            flagged_df.filter("leads").dropDuplicates(["key"])
        )
    return unwrap_documents(deduplicated_df, {})


def build_similarity_edges(
    fingerprints: DataFrame,
    max_distance: int = 3,
    max_bucket_size: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Build edges that yield the same connected components as the full set of pairs within ``max_distance``.

    ``fingerprints`` must be staged and hold distinct fingerprints in its ``node`` column.
    """

    def search_bucket(bucket: pa.Table) -> pa.Table:
        index = GrayIndex(bucket["node"].to_numpy().view(np.uint64))
        forest = Forest(index.codes.view(np.int64))
        for left, right in index.close_pairs(max_distance):
            forest.unite(left, right)
        return forest.stars()

    # A bucket with more than 2**max_distance fingerprints always has enough varying bits to be split.
    bucketed_df = _assign_buckets(
        fingerprints, max_distance + 1, max(max_bucket_size, 2**max_distance)
    )
    return bucketed_df.groupBy("cell").applyInArrow(search_bucket, EDGE_SCHEMA)


def split_masks(size: int, ones: list[int], n_masks: int, target: float) -> list[int]:
    """Choose disjoint bitmasks, each expected to split ``size`` fingerprints into groups of at most ``target``.

    ``ones`` holds the number of fingerprints with each bit set. Bits are assigned round-robin, most balanced
    first, so a large cluster of near-duplicates is split on the few bits in which its members differ.
    """
    masks = [0] * n_masks
    estimated_max_sizes = [float(size)] * n_masks
    majority_ratios = [max(count, size - count) / size if size else 1 for count in ones]
    for rank, bit in enumerate(sorted(range(BITS), key=majority_ratios.__getitem__)):
        mask_index = rank % n_masks
        if majority_ratios[bit] < 1 and (
            not masks[mask_index] or estimated_max_sizes[mask_index] > target
        ):
            masks[mask_index] |= 1 << bit
            estimated_max_sizes[mask_index] *= majority_ratios[bit]
    return sorted({mask - (1 << BITS) if mask >> BITS - 1 else mask for mask in masks})


def _assign_buckets(
    fingerprints: DataFrame, n_masks: int, max_bucket_size: int
) -> DataFrame:
    """Assign fingerprints (``node``) to buckets (``cell``) so pairs differing in fewer than ``n_masks`` bits share one.

    By the pigeonhole principle, such a pair matches on at least one of any ``n_masks`` disjoint masks. An oversized
    bucket can therefore be replaced by one bucket per mask and masked value, repeating until none is oversized.
    """
    choose_masks = partial(
        split_masks, n_masks=n_masks, target=max_bucket_size / _HEADROOM
    )
    count_exprs = F.count("*"), F.array(
        *(F.count_if(F.getbit("node", F.lit(bit)) == 1) for bit in range(BITS))
    )
    child_bucket = F.xxhash64("cell", "mask", F.col("node").bitwiseAND(F.col("mask")))
    initial_masks = array_literal(
        choose_masks(*fingerprints.agg(*count_exprs).first()), LONG
    )
    pending_df = fingerprints.select(
        F.lit(0).alias("cell"), "node", initial_masks.alias("masks")
    )
    completed_dfs = []
    while True:
        bucketed_df = stage_to_parquet(
            pending_df.withColumn("mask", F.explode("masks")).select(
                child_bucket.alias("cell"), "node"
            ),
            "cells",
        )
        oversized_df = stage_to_parquet(
            bucketed_df.groupBy("cell")
            .count()
            .filter(F.col("count") > max_bucket_size),
            "overfull_cells",
        )
        if oversized_df.isEmpty():
            return union_by_name([*completed_dfs, bucketed_df])
        joined_df = join_lookup(bucketed_df, oversized_df, "cell")
        completed_dfs.append(joined_df.filter(F.col("count").isNull()).drop("count"))
        remaining_df = joined_df.filter(F.col("count").isNotNull())
        masks_df = stage_to_parquet(
            remaining_df.groupBy("cell").agg(
                F.udf(choose_masks, "array<long>")(*count_exprs).alias("masks")
            ),
            "cell_masks",
        )
        pending_df = join_lookup(remaining_df, masks_df, "cell", F.lit(8 * n_masks))


def _with_representatives(
    docs: DataFrame, shingle_words: int, max_distance: int, max_bucket_size: int
) -> DataFrame:
    """Return each row's ``doc_id``, ``key``, fingerprint (``node``) and component representative (``leader``)."""
    if shingle_words < 1 or not 0 <= max_distance <= _MAX_DISTANCE:
        raise ConfigurationError(
            f"shingles need a word or more, and the distance must be 0 to {_MAX_DISTANCE}"
        )
    fingerprint_col = apply_text_udf(
        partial(fingerprint, shingle_words=shingle_words), pa.int64()
    )
    fingerprints_df = stage_to_parquet(
        docs.select(
            "doc_id", document_key().alias("key"), fingerprint_col.alias("node")
        ),
        "fingerprints",
    )
    distinct_df = stage_to_parquet(
        fingerprints_df.groupBy("node").agg(
            F.min(_representative_sort_key()).alias("first"), F.count("*").alias("size")
        ),
        "classes",
    )
    labels_df = label_connected_components(
        stage_to_parquet(
            build_similarity_edges(distinct_df, max_distance, max_bucket_size),
            "close_links",
        )
    )

    has_duplicates = F.col("label").isNotNull() | (F.col("size") > 1)
    duplicates_df = (
        join_lookup(distinct_df, labels_df, "node")
        .filter(has_duplicates)
        .withColumn("label", F.coalesce("label", "node"))
    )
    representatives_df = stage_to_parquet(
        duplicates_df.groupBy("label").agg(F.min("first").alias("leader")), "leaders"
    )
    node_lookup_df = stage_to_parquet(
        join_lookup(duplicates_df, representatives_df, "label").select(
            "node", "leader"
        ),
        "leaders",
    )
    joined_df = join_lookup(fingerprints_df, node_lookup_df, "node")
    return joined_df.withColumns(
        {
            "has_company": F.col("leader").isNotNull(),
            "leader": F.coalesce("leader", _representative_sort_key()),
        }
    )


def _representative_sort_key() -> Column:
    return F.struct(F.col("doc_id").isNull().alias("lacks_id"), "doc_id", "key")
