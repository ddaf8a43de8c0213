"""Near-duplicate detection for embeddings using product quantisation.

1. Identical vectors are deduplicated, and a :class:`~stockcast.llm.quantiser.Quantiser` is fitted on a sample.
2. Each distinct vector is assigned an inverted list (its ``home``), a residual code, and the lists to probe.
3. Adjacent lists are grouped into shards. A shard's members and queries are split into blocks, and each pair
   of blocks (a tile) is one task, which spreads a skewed list across tasks.
4. Distance table lookups on the codes select candidates, which are verified by exact cosine similarity. Tasks
   emit match counts and enough edges to preserve connectivity, never all pairs.

Vectors within half the threshold angle of their centroid, a list's *core*, are all within the threshold of
each other. They are counted without pairwise comparison, so a large cluster of near duplicates takes linear time.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import FloatType

from stockcast.errors import ConfigurationError
from stockcast.functions.logic import array_literal
from stockcast.llm.components import Forest, label_connected_components
from stockcast.llm.lookups import bounded_sample, digest, join_lookup
from stockcast.llm.quantiser import (
    Quantiser,
    fit_quantiser,
    compute_asymmetric_distances,
    rescale_vectors,
    normalise_vectors,
)
from stockcast.llm.workers import cache_per_worker
from stockcast.runtime import stage_to_parquet
from stockcast.schemas import LONG

_INDEX_FIELDS = "home int, code binary, error float, is_core boolean, probes array<int>"
_MATCH_SCHEMA = "node long, other long, n_links long"

_SAMPLE_ROWS_PER_LIST = 64
_INDEX_BATCH_ROWS = 1024
_QUERY_BATCH_ROWS = 256
_MEMBER_BATCH_ROWS = 2048
_RERANK_VALUES = 1 << 20

# Exceeds the worst-case single-precision rounding error in a distance between unit vectors.
_ROUNDING_TOLERANCE = 1e-3


@dataclass(frozen=True)
class SearchConfig:
    """Similarity threshold and resource limits for the near-duplicate search.

    Attributes:
        recall: target probing recall for pairs exactly at ``min_cosine``. More similar pairs have higher recall.
        sample_values: maximum size of the sample collected to fit the quantiser, in vector components.
        block_values: size of each of a task's member and query blocks, in vector components.
    """

    min_cosine: float = 0.95
    recall: float = 0.995
    sample_values: int = 1 << 23
    block_values: int = 1 << 22

    def __post_init__(self) -> None:
        if not (0 < self.min_cosine <= 1 and 0 < self.recall <= 1):
            raise ConfigurationError(
                "min_cosine and recall must be above 0 and at most 1"
            )


def find_near_duplicate_vectors(
    vectors: DataFrame, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and a ``kept`` flag for each row.

    Rows match if the double-precision cosine similarity of their ``embedding`` is at least ``min_cosine``; pairs
    below it never match. ``n_links`` counts a row's direct matches. ``component_id`` is the smallest id in its
    connected component, and rows with that id are kept.

    A vector that is null, empty or zero, or has a null or non-finite component, matches nothing. Vectors
    of different lengths never match. Duplicate rows match each other. A row with a null id is matched like any
    other, but is never kept.
    """
    is_float32 = vectors.schema["embedding"].dataType.elementType == FloatType()
    vector = (
        F.col("embedding") if is_float32 else F.col("embedding").cast("array<double>")
    )
    cleaned_df = vectors.select(
        "vec_id", F.when(_is_valid_vector(vector), vector).alias("vector")
    )
    grouped = cleaned_df.dropna(subset="vector").groupBy(
        "vector", digest("vector").alias("key")
    )
    distinct_df = grouped.agg(
        F.min("vec_id").alias("first_id"), F.count("*").alias("copies")
    )
    distinct_df = stage_to_parquet(
        distinct_df.withColumn("node", F.monotonically_increasing_id()),
        "distinct_vectors",
    )

    matches = stage_to_parquet(
        _find_matches(distinct_df.select("node", "copies", "vector"), config),
        "findings",
    )
    labels = label_connected_components(
        matches.filter(F.col("node") != F.col("other")).select("node", "other")
    )
    degrees = stage_to_parquet(
        matches.groupBy("node").agg(F.sum("n_links").alias("n_links")), "degrees"
    )
    joined_df = join_lookup(
        join_lookup(distinct_df.drop("vector"), degrees, "node"), labels, "node"
    )
    n_links = F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1
    matched_df = joined_df.withColumns(
        {"n_links": n_links, "label": F.coalesce("label", "node")}
    ).filter("n_links > 0")
    component_ids = stage_to_parquet(
        matched_df.groupBy("label").agg(F.min("first_id").alias("component_id")),
        "component_ids",
    )
    results = stage_to_parquet(
        join_lookup(matched_df, component_ids, "label").select(
            "key", "n_links", "component_id"
        ),
        "linked_vectors",
    )

    component_id = F.coalesce("component_id", "vec_id")
    return join_lookup(
        cleaned_df.select("vec_id", digest("vector").alias("key")), results, "key"
    ).select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        F.coalesce(F.col("vec_id") == component_id, F.lit(False)).alias("kept"),
    )


def _is_valid_vector(vector: Column) -> Column:
    is_finite = F.forall(
        vector, lambda value: value.isNotNull() & (F.abs(value) < math.inf)
    )
    return is_finite & F.exists(vector, lambda value: value != 0)


def _find_matches(distinct_df: DataFrame, config: SearchConfig) -> DataFrame:
    """Return edges from ``node`` to ``other``. A node's ``n_links`` values sum to the number of rows it matches."""
    spark = distinct_df.sparkSession
    dim_counts = distinct_df.groupBy(F.size("vector").alias("length")).count()
    n_vectors, most_common = dim_counts.agg(
        F.sum("count"), F.max(F.struct("count", "length"))
    ).first()
    if not n_vectors:
        return spark.createDataFrame([], _MATCH_SCHEMA)
    n_eligible, dim = most_common
    n_sample = max(
        min(math.isqrt(n_vectors) * _SAMPLE_ROWS_PER_LIST, config.sample_values // dim),
        1,
    )
    eligible_df = distinct_df.filter(F.size("vector") == dim).select("vector")
    sample = _to_matrix(
        bounded_sample(eligible_df, F.col("vector"), n_eligible, n_sample).toArrow()[
            "vector"
        ]
    )
    n_lists = min(math.isqrt(n_vectors), 1 + len(sample) // 8)
    quantiser = fit_quantiser(
        normalise_vectors(sample), n_lists, config.min_cosine, config.recall
    )
    get_quantiser = cache_per_worker(spark, lambda: quantiser)

    indexed_df = stage_to_parquet(
        _build_index(distinct_df, get_quantiser, config.min_cosine), "indexed_vectors"
    )
    block_rows = max(config.block_values // dim, 1)
    n_shards = max(
        math.ceil(n_vectors / block_rows), spark.sparkContext.defaultParallelism
    )
    members, queries = _build_tiles(
        indexed_df, math.ceil(len(quantiser.centroids) / n_shards), block_rows
    )

    def search_tile(members: pa.Table, queries: pa.Table) -> pa.Table:
        return _search_tile(members, queries, get_quantiser(), config.min_cosine)

    tile_keys = ["shard", "length", "member_block", "query_block"]
    tile_matches = (
        members.groupBy(*tile_keys)
        .cogroup(queries.groupBy(*tile_keys))
        .applyInArrow(search_tile, _MATCH_SCHEMA)
    )
    return tile_matches.unionByName(_find_core_matches(indexed_df))


def _build_index(
    distinct_df: DataFrame, get_quantiser: Callable[[], Quantiser], min_cosine: float
) -> DataFrame:
    def index_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            dims = pc.list_value_length(batch["vector"])
            for dim in dims.unique():
                same_dim_batch = batch.filter(pc.equal(dims, dim))
                for start in range(0, len(same_dim_batch), _INDEX_BATCH_ROWS):
                    yield _index_batch(
                        same_dim_batch.slice(start, _INDEX_BATCH_ROWS),
                        get_quantiser(),
                        min_cosine,
                    )

    return distinct_df.mapInArrow(
        index_partition, ", ".join([*map(" ".join, distinct_df.dtypes), _INDEX_FIELDS])
    )


def _index_batch(
    batch: pa.RecordBatch, quantiser: Quantiser, min_cosine: float
) -> pa.RecordBatch:
    """Append the index columns to a batch of vectors.

    A pair spanning two lists is searched from the lower-numbered list only, so a vector never probes a list
    before its home list.
    """
    points = quantiser.fitted(normalise_vectors(_to_matrix(batch["vector"])))
    list_ids, probe_mask = quantiser.lists(points)
    codes, errors = quantiser.encode(points, list_ids)
    centroids = quantiser.centroids[list_ids].astype(np.float64)
    half_angle_cosine = math.sqrt((1 + min_cosine) / 2) + _ROUNDING_TOLERANCE**2
    is_core = (points * centroids).sum(axis=1) > half_angle_cosine * np.linalg.norm(
        centroids, axis=1
    )
    probe_mask &= np.arange(probe_mask.shape[1]) >= (list_ids + is_core)[:, None]
    offsets = np.r_[0, np.cumsum(probe_mask.sum(axis=1))].astype(np.int32)
    index_columns = {
        "home": list_ids.astype(np.int32),
        "code": pa.array([code.tobytes() for code in codes], pa.binary()),
        "error": errors.astype(np.float32),
        "is_core": is_core,
        "probes": pa.ListArray.from_arrays(
            offsets, np.nonzero(probe_mask)[1].astype(np.int32)
        ),
    }
    return pa.record_batch(dict(zip(batch.column_names, batch.columns)) | index_columns)


def _build_tiles(
    indexed_df: DataFrame, lists_per_shard: int, block_rows: int
) -> tuple[DataFrame, DataFrame]:
    """Replicate members and queries across the other side's blocks, so each pair in a shard shares exactly one tile."""

    def get_shard(list_id: Column) -> Column:
        return F.floor(list_id / lists_per_shard).cast("int")

    members = indexed_df.drop("probes").withColumn("shard", get_shard(F.col("home")))
    queries = (
        indexed_df.drop("code", "error", "is_core")
        .withColumn(
            "shard", F.explode(F.array_distinct(F.transform("probes", get_shard)))
        )
        .withColumn(
            "probes",
            F.filter("probes", lambda list_id: get_shard(list_id) == F.col("shard")),
        )
    )

    def count_blocks(df: DataFrame) -> Column:
        shard_sizes = dict(df.groupBy("shard").count().collect())
        counts = [
            math.ceil(shard_sizes.get(shard, 0) / block_rows)
            for shard in range(max(shard_sizes, default=0) + 1)
        ]
        return F.coalesce(F.get(array_literal(counts, LONG), "shard"), F.lit(0))

    block_counts = {
        "member_block": count_blocks(members),
        "query_block": count_blocks(queries),
    }

    def assign_tiles(df: DataFrame, block_col: str, other_block_col: str) -> DataFrame:
        assigned_df = df.filter(block_counts[other_block_col] > 0).withColumn(
            block_col, F.pmod(F.xxhash64("node"), block_counts[block_col])
        )
        replicated_df = assigned_df.withColumn(
            other_block_col,
            F.explode(F.sequence(F.lit(0), block_counts[other_block_col] - 1)),
        )
        return replicated_df.withColumn("length", F.size("vector"))

    return assign_tiles(members, "member_block", "query_block"), assign_tiles(
        queries, "query_block", "member_block"
    )


def _search_tile(
    members: pa.Table, queries: pa.Table, quantiser: Quantiser, min_cosine: float
) -> pa.Table:
    combined = pa.concat_tables(
        [
            table.select(["node", "copies", "vector"])
            for table in (members, queries)
            if len(table)
        ]
    )
    nodes = combined["node"].to_numpy()
    copies = combined["copies"].to_numpy()
    vectors = _to_matrix(combined["vector"])
    forest = Forest(nodes)
    n_links = np.zeros(len(nodes), np.int64)
    candidates = (
        _iter_candidate_pairs(members, queries, quantiser)
        if len(members) and len(queries)
        else ()
    )
    for member_idx, query_idx in candidates:
        pairs = np.stack([member_idx, query_idx + len(members)])
        for left, right in np.array_split(
            pairs, 1 + len(member_idx) * vectors.shape[1] // _RERANK_VALUES, axis=1
        ):
            is_match = _cosine_similarities(vectors[left], vectors[right]) >= min_cosine
            left, right = left[is_match], right[is_match]
            np.add.at(n_links, left, copies[right])
            np.add.at(n_links, right, copies[left])
            forest.unite(left, right)
    return pa.table(
        {"node": nodes, "other": forest.smallest(), "n_links": n_links}
    ).filter(n_links > 0)


def _iter_candidate_pairs(
    members: pa.Table, queries: pa.Table, quantiser: Quantiser
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the member and query indices of candidate pairs, without duplicates.

    A member lies within ``error`` of the vector reconstructed from its code. By the triangle inequality, a query
    farther from that reconstruction than the radius plus the error can't match, so pruning has no false negatives.
    """
    codes = np.frombuffer(b"".join(members["code"].to_pylist()), np.uint8).reshape(
        len(members), -1
    )
    max_sq_distances = (
        members["error"].to_numpy() + quantiser.radius + _ROUNDING_TOLERANCE
    ) ** 2
    member_nodes = members["node"].to_numpy()
    is_core = members["is_core"].to_numpy()
    query_nodes = queries["node"].to_numpy()
    query_list_ids = queries["home"].to_numpy()
    points = quantiser.fitted(normalise_vectors(_to_matrix(queries["vector"])))
    probes = queries["probes"].combine_chunks()
    probe_to_query = pc.list_parent_indices(probes).to_numpy()
    probes_by_list = _group_indices_by_value(probes.flatten().to_numpy())
    for list_id, list_members in _group_indices_by_value(
        members["home"].to_numpy()
    ).items():
        for query_batch in _iter_blocks(
            probe_to_query[probes_by_list.get(list_id, [])], _QUERY_BATCH_ROWS
        ):
            distance_tables = quantiser.tables(points[query_batch], list_id)
            for member_batch in _iter_blocks(list_members, _MEMBER_BATCH_ROWS):
                row_idx, col_idx = np.nonzero(
                    compute_asymmetric_distances(distance_tables, codes[member_batch])
                    <= max_sq_distances[member_batch, None]
                )
                member_idx = member_batch[row_idx]
                query_idx = query_batch[col_idx]
                # Non-core pairs within a list appear in both directions; keep the one where the query is the smaller node.
                is_canonical = (
                    (query_list_ids[query_idx] != list_id)
                    | is_core[member_idx]
                    | (query_nodes[query_idx] < member_nodes[member_idx])
                )
                if is_canonical.any():
                    yield member_idx[is_canonical], query_idx[is_canonical]


def _find_core_matches(indexed_df: DataFrame) -> DataFrame:
    core_df = indexed_df.filter("is_core").select(
        digest("home", F.size("vector")).alias("core"), "node", "copies"
    )
    totals = stage_to_parquet(
        core_df.groupBy("core").agg(
            F.min("node").alias("other"), F.sum("copies").alias("total")
        ),
        "cores",
    )
    return join_lookup(core_df, totals, "core").select(
        "node", "other", (F.col("total") - F.col("copies")).alias("n_links")
    )


def _cosine_similarities(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    left = rescale_vectors(left)
    right = rescale_vectors(right)
    return np.vecdot(left, right) / np.sqrt(
        np.vecdot(left, left) * np.vecdot(right, right)
    )


def _to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert an Arrow array of equal-length lists to a matrix with one row per list."""
    return pc.list_flatten(vectors).to_numpy().reshape(len(vectors), -1)


def _group_indices_by_value(values: np.ndarray) -> dict[int, np.ndarray]:
    order = np.argsort(values, kind="stable")
    distinct, starts = np.unique(values[order], return_index=True)
    return dict(zip(distinct.tolist(), np.split(order, starts[1:])))


def _iter_blocks(values: np.ndarray, size: int) -> Iterator[np.ndarray]:
    return (values[start : start + size] for start in range(0, len(values), size))
