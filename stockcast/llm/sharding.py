"""Build size-balanced shards that co-locate similar documents, using a k-d tree. Runs entirely in Spark SQL.

Each node covers a range of shards. It is split at the byte-weighted median of its widest metadata dimension,
until every leaf is a single shard. For an odd number of shards, the split point shifts proportionally. All
nodes at the same level are split together.

Medians are found without sorting: a byte-weighted histogram locates the bin containing the median, and only
that bin is refined. The low bits of each split key hold hashes of the row's group, id and position as
tie-breakers. This handles skew by allowing splits within a source, a group or a large set of identical rows.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass, field
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from stockcast.errors import ConfigurationError
from stockcast.functions.logic import array_literal
from stockcast.llm.columns import text_or_empty, unwrap_documents
from stockcast.llm.lookups import digest, join_lookup
from stockcast.operators.ordering import with_row_ids
from stockcast.runtime import choose_num_partitions, stage_to_parquet
from stockcast.schemas import LONG

ROW_OVERHEAD = 16

_COORDINATE_BITS = 14
_GROUP_BITS = 16
_ID_BITS = 14
_POSITION_BITS = 18
_ROW_BITS = _ID_BITS + _POSITION_BITS
_TIE_BITS = _GROUP_BITS + _ROW_BITS
_HISTOGRAM_BITS = 12
_KEY_UPPER_BOUND = 1 << 62


@dataclass(frozen=True)
class _Node:
    """A k-d tree node whose rows are assigned to ``n_shards`` shards starting at ``first_shard``."""

    first_shard: int
    n_shards: int
    n_bytes: int
    n_rows: int

    @property
    def is_leaf(self) -> bool:
        return self.n_shards <= 1 or self.n_rows <= 1

    @property
    def goal(self) -> int:
        """The target size of the left child, in bytes."""
        return self.n_bytes * (self.n_shards // 2) // max(self.n_shards, 1)

    def children(self, split: "_Cut") -> list["_Node"]:
        n_left_shards = self.n_shards if self.is_leaf else self.n_shards // 2
        right_counts = (
            self.n_shards - n_left_shards,
            self.n_bytes - split.n_bytes,
            self.n_rows - split.n_rows,
        )
        return [
            _Node(self.first_shard, n_left_shards, split.n_bytes, split.n_rows),
            _Node(self.first_shard + n_left_shards, *right_counts),
        ]


@dataclass(frozen=True)
class _Cut:
    """A split point: the right child's inclusive lower bound ``key`` and the left child's byte and row counts."""

    key: int
    n_bytes: int
    n_rows: int


@dataclass(frozen=True)
class _SplitTree:
    """The dimension and key of each split, in level order. Node ``n`` has children ``2n + 1`` and ``2n + 2``."""

    dimensions: list[int] = field(default_factory=list)
    keys: list[int] = field(default_factory=list)

    def node_of(self, keys: Column) -> Column:
        """Traverse the tree with a row's keys and return its node index within the level below the last splits."""
        dimensions = array_literal(self.dimensions, LONG)
        split_keys = array_literal(self.keys, LONG)

        def select_child(node: Column, _: Column) -> Column:
            return (
                2 * node + 1 + (keys[dimensions[node]] >= split_keys[node]).cast("int")
            )

        levels = F.array_repeat(F.lit(0), len(self.keys).bit_length())
        return F.aggregate(levels, F.lit(0), select_child) - len(self.keys)


def stored_size() -> Column:
    """Return the UTF-8 byte length of a row's text (0 if null) plus ``ROW_OVERHEAD``."""
    return F.octet_length(text_or_empty()).cast("long") + ROW_OVERHEAD


def assign_shards(
    docs: DataFrame,
    dimensions: Sequence[Column | str],
    n_shards: int | None = None,
    target_bytes: int | None = None,
    size: Column | None = None,
    group: Column | str | None = None,
    tolerance: float = 0.002,
) -> DataFrame:
    """Add each row's ``shard`` and ``slot``, a consecutive zero-based index within the shard, ordered by id.

    Every row is assigned, including those with null or duplicate ids. Shard sizes can differ by about the size of
    their largest row, and some shards stay empty if there are too few rows. Input partitioning does not affect
    the resulting shards.

    Args:
        dimensions: the metadata columns to split on. Numeric columns are min-max scaled, with null and non-finite
            values lowest. Other columns are ordered by hash, which co-locates equal values, including nulls.
        n_shards: the number of shards. Alternatively, pass ``target_bytes`` to derive it from the total size.
        size: the row size in bytes, clamped to at least 1. Defaults to :func:`stored_size`.
        group: a key for co-locating rows regardless of their metadata, such as duplicates of a text. A group shares
            a shard unless a split falls inside it and would have to move by more than half the largest row's size.
        tolerance: the allowed deviation of a split from its median, as a fraction of the shard size.
    """
    sizing_args = [value for value in (n_shards, target_bytes) if value is not None]
    if len(sizing_args) != 1 or sizing_args[0] < 1 or not dimensions:
        raise ConfigurationError(
            "give some dimensions, and either a positive n_shards or a positive target_bytes"
        )
    weight = F.greatest(stored_size() if size is None else size.cast("long"), F.lit(1))
    points_df = stage_to_parquet(
        _with_split_keys(docs, dimensions, weight, group), "unsharded"
    )
    n_bytes, n_rows, max_row_bytes = (
        points_df.agg(F.sum("bytes"), F.count("*"), F.max("bytes")).fillna(0).first()
    )
    n_shards = n_shards or max(math.ceil(n_bytes / target_bytes), 1)

    nodes, tree = [_Node(0, n_shards, n_bytes, n_rows)], _SplitTree()
    while not all(node.is_leaf for node in nodes):
        assigned_df = points_df.withColumn("node", tree.node_of(F.col("keys")))
        widest_dims, ranges = _find_widest_dimensions(
            assigned_df, len(nodes), len(dimensions)
        )
        keyed_df = assigned_df.withColumn(
            "key", F.col("keys")[_lookup_by_node(widest_dims)]
        )
        splits = _find_median_splits(
            keyed_df, nodes, ranges, tolerance * n_bytes / n_shards, max_row_bytes / 2
        )
        tree = _SplitTree(
            tree.dimensions + widest_dims, tree.keys + [split.key for split in splits]
        )
        nodes = [
            child
            for node, split in zip(nodes, splits)
            for child in node.children(split)
        ]

    assigned_df = points_df.select(
        "doc", "doc_id", tree.node_of(F.col("keys")).alias("node")
    )
    numbered_df = with_row_ids(
        assigned_df, [F.col("node"), F.asc_nulls_last("doc_id")], "row", from_files=True
    )
    row_offset = _lookup_by_node(
        list(accumulate((node.n_rows for node in nodes), initial=0))
    )
    shard = _lookup_by_node([node.first_shard for node in nodes]).cast("int")
    return unwrap_documents(
        numbered_df, {"shard": shard, "slot": F.col("row") - row_offset}
    )


def write_shards(sharded_df: DataFrame, output_dir: str) -> None:
    """Write the result of :func:`assign_shards` as Parquet partitioned by shard. ``output_dir`` must not exist."""
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        output_dir
    )


def _lookup_by_node(values: list[int]) -> Column:
    return array_literal(values, LONG)[F.col("node")]


def _hash_bits(name: str, n_bits: int) -> Column:
    return F.shiftrightunsigned(F.xxhash64(name), 64 - n_bits)


def _with_split_keys(
    docs: DataFrame,
    dimensions: Sequence[Column | str],
    size: Column,
    group: Column | str | None,
) -> DataFrame:
    """Add ``bytes`` and one split key per dimension: the coordinate in the high bits, tie-breakers in the low bits."""
    names = [f"dimension_{index}" for index in range(len(dimensions))]
    df = docs.select(
        F.struct("*"),
        "doc_id",
        size,
        digest("doc_id" if group is None else group),
        *dimensions,
    )
    df = df.toDF("doc", "doc_id", "bytes", "group", *names)
    df = df.withColumn("place", _build_coordinates(df, names))
    if group is not None:
        group_bounds_df = df.groupBy("group").agg(
            F.min("place").alias("shared"), F.max("place").alias("last")
        )
        overrides_df = stage_to_parquet(
            group_bounds_df.filter(F.col("shared") != F.col("last")).drop("last"),
            "scattered_groups",
        )
        df = join_lookup(df, overrides_df, "group", F.lit(8 * len(names)))
        df = df.withColumn("place", F.coalesce("shared", "place"))
    tie_breaker = F.lit(0).cast("long")
    for name, n_bits in (
        ("group", _GROUP_BITS),
        ("doc_id", _ID_BITS),
        ("position", _POSITION_BITS),
    ):
        tie_breaker = F.shiftleft(tie_breaker, n_bits) + _hash_bits(name, n_bits)
    keys = F.transform(
        "place", lambda coordinate: F.shiftleft(coordinate, _TIE_BITS) + tie_breaker
    ).alias("keys")
    return df.withColumn("position", F.monotonically_increasing_id()).select(
        "doc", "doc_id", "bytes", keys
    )


def _build_coordinates(df: DataFrame, names: Sequence[str]) -> Column:
    numeric_cols = [
        name for name in names if isinstance(df.schema[name].dataType, NumericType)
    ]
    # Halve the values so that subtracting two finite values cannot overflow.
    values = {
        name: F.when(F.abs(value := F.col(name).cast("double")) < math.inf, value / 2)
        for name in numeric_cols
    }
    min_max_exprs = [
        F.array(F.min(value), F.max(value)).alias(name)
        for name, value in values.items()
    ]
    ranges = df.agg(*min_max_exprs).first() if numeric_cols else {}

    def to_coordinate(name: str) -> Column:
        if name not in values:
            return _hash_bits(name, _COORDINATE_BITS)
        low, high = (F.lit(bound).cast("double") for bound in ranges[name])
        scaled = F.coalesce(F.try_divide(values[name] - low, high - low), F.lit(0.0))
        return F.floor(scaled * ((1 << _COORDINATE_BITS) - 1))

    return F.array(*map(to_coordinate, names))


def _find_widest_dimensions(
    assigned_df: DataFrame, n_nodes: int, n_dimensions: int
) -> tuple[list[int], dict[int, tuple[int, int]]]:
    """Return each node's widest dimension and its (min, max) key range. Ties resolve to the first dimension."""
    keys = [F.col("keys")[index] for index in range(n_dimensions)]
    bounds_df = assigned_df.groupBy("node").agg(
        F.array(*(F.array(F.min(key), F.max(key)) for key in keys))
    )
    widest_dims, ranges = [0] * n_nodes, {}
    for node, bounds in bounds_df.coalesce(
        choose_num_partitions(assigned_df.sparkSession, n_nodes)
    ).collect():
        widths = [(high >> _TIE_BITS) - (low >> _TIE_BITS) for low, high in bounds]
        widest_dims[node] = widths.index(max(widths))
        ranges[node] = tuple(bounds[widest_dims[node]])
    return widest_dims, ranges


def _find_median_splits(
    keyed_df: DataFrame,
    nodes: list[_Node],
    ranges: dict[int, tuple[int, int]],
    tolerance_bytes: float,
    group_tolerance_bytes: float,
) -> list[_Cut]:
    """Narrow each node's key range until one boundary is within ``tolerance_bytes`` of the weighted median.

    A range containing a single group may deviate by up to ``group_tolerance_bytes`` to avoid splitting the group.
    """
    splits = [_Cut(_KEY_UPPER_BOUND, node.n_bytes, node.n_rows) for node in nodes]
    ranges = {
        index: bounds for index, bounds in ranges.items() if not nodes[index].is_leaf
    }
    while ranges:
        median_bins, ranges = _find_median_bins(keyed_df, nodes, ranges), {}
        for (
            index,
            low,
            high,
            n_bytes,
            n_rows,
            cumulative_bytes,
            cumulative_rows,
        ) in median_bins:
            node = nodes[index]
            lower_split = _Cut(
                low, cumulative_bytes - n_bytes, cumulative_rows - n_rows
            )
            upper_split = _Cut(high + 1, cumulative_bytes, cumulative_rows)
            candidates = [
                split
                for split in (lower_split, upper_split)
                if 0 < split.n_rows < node.n_rows
            ]
            splits[index] = min(
                candidates or [lower_split],
                key=lambda split: abs(split.n_bytes - node.goal),
            )
            max_error = (
                max(tolerance_bytes, group_tolerance_bytes)
                if low >> _ROW_BITS == high >> _ROW_BITS
                else tolerance_bytes
            )
            if low < high and (
                not candidates or abs(splits[index].n_bytes - node.goal) > max_error
            ):
                ranges[index] = (low, high)
    return splits


def _find_median_bins(
    keyed_df: DataFrame, nodes: list[_Node], ranges: dict[int, tuple[int, int]]
) -> list[Row]:
    """Collect one row per node in ``ranges``: the first histogram bin whose cumulative bytes exceed the target."""
    bounds = [ranges.get(index, (0, 0)) for index in range(len(nodes))]
    shifts = [
        max((low ^ high).bit_length() - _HISTOGRAM_BITS, 0) for low, high in bounds
    ]
    # Clamp out-of-range keys into an underflow bin and an overflow bin.
    underflow_bin, overflow_bin = (
        _lookup_by_node(
            [
                (key_range[side] >> shift) + offset
                for key_range, shift in zip(bounds, shifts)
            ]
        )
        for side, offset in ((0, -1), (1, 1))
    )
    bin_number = F.greatest(
        underflow_bin, F.least(overflow_bin, F.expr("shiftright(key, shift)"))
    )
    bins = keyed_df.withColumn("shift", _lookup_by_node(shifts).cast("int")).groupBy(
        "node", bin_number.alias("bin")
    )
    histogram_df = bins.agg(
        F.min("key"),
        F.max("key"),
        F.sum("bytes").alias("bytes"),
        F.count("*").alias("rows"),
    )
    n_partitions = choose_num_partitions(
        keyed_df.sparkSession, len(ranges) << _HISTOGRAM_BITS
    )
    cumulative_window = Window.partitionBy("node").orderBy("bin")
    running_totals = {
        f"{name}_through": F.sum(name).over(cumulative_window)
        for name in ("bytes", "rows")
    }
    excess_bytes = F.col("bytes_through") - _lookup_by_node(
        [node.goal for node in nodes]
    )
    median_bins_df = (
        histogram_df.coalesce(n_partitions)
        .withColumns(running_totals)
        .filter(excess_bytes.between(1, F.col("bytes")))
    )
    return [
        row
        for row in median_bins_df.drop("bin").coalesce(n_partitions).collect()
        if row.node in ranges
    ]
