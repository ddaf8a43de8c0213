"""Retailer benchmarking: product mix similarity and market-adjusted consumption indexes."""

import math
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockcast.analytics.overlaps import (
    BLOCK_PAIR,
    TILE,
    closest_of_block_pairs,
    pairs_of_tile,
)
from stockcast.functions.logic import array_literal
from stockcast.operators.cells import consumption_cells
from stockcast.runtime import checkpoint
from stockcast.schemas import DOUBLE, LONG, PRODUCT_MONTH, SERIES, schema_of

_TILES_PER_TASK = 64
_OVERLAP_SCHEMA = schema_of(retailer=LONG, peer=LONG, n_shared=LONG, dot=DOUBLE)


def find_nearest_peers(
    ledger: DataFrame,
    count: int = 5,
    block_retailers: int = 512,
    block_products: int = 2_048,
) -> DataFrame:
    """Find each retailer's ``count`` nearest peers by exact cosine similarity of per-product consumption.

    A self-join on product would emit every retailer pair for each product. Instead, the retailer-by-product
    matrix is split into blocks of roughly the given size and tasks multiply pairs of blocks, so only
    the partial sums over each block of products are shuffled.
    """
    totals = (
        consumption_cells(ledger)
        .groupBy(*SERIES)
        .agg(F.sum("consumption").alias("units"))
    )
    entries = checkpoint(totals.where(F.col("units") > 0))
    unique_pairs = _compute_overlaps(entries, count, block_retailers, block_products)
    symmetric_pairs = F.stack(F.lit(2), "retailer", "peer", "peer", "retailer").alias(
        "retailer", "peer"
    )
    norms = entries.groupBy("retailer").agg(
        F.sqrt(F.sum(F.col("units") ** 2)).alias("norm")
    )
    similarities = (
        unique_pairs.select(symmetric_pairs, "n_shared", "dot")
        .join(norms, "retailer")
        .join(norms.toDF("peer", "peer_norm"), "peer")
        .withColumn(
            "similarity", F.try_divide("dot", F.col("norm") * F.col("peer_norm"))
        )
    )
    # Round so that floating-point summation order doesn't break ties between equally similar peers.
    rank_window = Window.partitionBy("retailer").orderBy(
        F.round("similarity", 9).desc(), "peer"
    )
    ranked = similarities.withColumn("peer_rank", F.row_number().over(rank_window))
    return ranked.where(F.col("peer_rank") <= count).select(
        "retailer", "peer_rank", "peer", "n_shared", "similarity"
    )


def _compute_overlaps(
    entries: DataFrame, count: int, block_retailers: int, block_products: int
) -> DataFrame:
    """Compute dot products and shared product counts for unique pairs, covering at least each retailer's nearest peers.

    With enough block pairs to use every core, one task processes all products of a block pair and emits only the
    closest pairs. Otherwise, work is also partitioned by product band and the partial sums of all pairs are merged.
    """
    n_retailers, n_products = entries.agg(*map(F.approx_count_distinct, SERIES)).first()
    parallelism = entries.sparkSession.sparkContext.defaultParallelism
    n_blocks = max(math.ceil(n_retailers / block_retailers), 1)
    n_block_pairs = math.comb(n_blocks + 1, 2)
    n_bands = math.ceil(max(n_products / block_products, parallelism / n_block_pairs))
    replicated = entries.select(
        "*",
        F.pmod(F.xxhash64("retailer"), F.lit(n_blocks)).alias("block"),
        F.pmod(F.xxhash64("productsku"), F.lit(n_bands)).alias("band"),
        F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1))).alias("partner"),
    )
    tiled = replicated.withColumns(
        {"lower": F.least("block", "partner"), "upper": F.greatest("block", "partner")}
    )
    # Tiles are only a few kilobytes but expensive to multiply, so size tasks by tile count, not shuffle bytes.
    n_tasks = max(n_block_pairs * n_bands // _TILES_PER_TASK, parallelism)
    if n_block_pairs >= parallelism:
        sorted_tiles = tiled.repartition(n_tasks, *BLOCK_PAIR).sortWithinPartitions(
            *TILE
        )
        return sorted_tiles.mapInPandas(
            partial(closest_of_block_pairs, count=count), _OVERLAP_SCHEMA
        )
    partial_sums = (
        tiled.repartition(n_tasks, *TILE)
        .groupBy(*TILE)
        .applyInPandas(pairs_of_tile, _OVERLAP_SCHEMA)
    )
    return partial_sums.groupBy("retailer", "peer").agg(
        F.sum("n_shared").alias("n_shared"), F.sum("dot").alias("dot")
    )


def estimate_retailer_effects(
    ledger: DataFrame, sweeps: int = 10, max_listed_retailers: int = 20_000
) -> DataFrame:
    """Estimate each retailer's consumption index, both raw and adjusted for its markets (product-months).

    Fits ln(1 + consumption) as a market level plus a retailer fixed effect by alternating means: each sweep
    updates the levels given the effects, then the effects given the levels. For up to ``max_listed_retailers``
    retailers, the effects are sent to tasks as an array literal; beyond that they are joined.
    """
    valid_cells = consumption_cells(ledger.where(F.col("mtd_consumption") >= 0))
    cells = checkpoint(
        valid_cells.select(
            "retailer", *PRODUCT_MONTH, F.log1p("consumption").alias("y")
        )
    )
    retailers = checkpoint(
        cells.groupBy("retailer").agg(
            F.count("*").alias("n_cells"), F.avg("y").alias("mean_y")
        )
    )
    overall_mean_expr = F.try_divide(
        F.sum(F.col("n_cells") * F.col("mean_y")), F.sum("n_cells")
    )
    n_retailers, overall_mean = retailers.agg(F.count("*"), overall_mean_expr).first()
    fit_effects = (
        _fit_effects_with_array
        if 0 < n_retailers <= max_listed_retailers
        else _fit_effects_with_joins
    )
    return fit_effects(cells, retailers, sweeps).select(
        "retailer",
        "n_cells",
        F.exp(F.col("mean_y") - overall_mean).alias("raw_index"),
        F.exp("effect").alias("adjusted_index"),
    )


def _fit_effects_with_array(
    cells: DataFrame, retailers: DataFrame, sweeps: int
) -> DataFrame:
    """Fit effects by grouping each market's few retailers once, so a sweep is a scan and a per-retailer aggregation."""
    retailer_ids, means = zip(*retailers.select("retailer", "mean_y").collect())
    retailer_index = F.broadcast(
        cells.sparkSession.tvf.posexplode(array_literal(retailer_ids, LONG)).toDF(
            "slot", "retailer"
        )
    )
    markets = checkpoint(
        cells.join(retailer_index, "retailer")
        .groupBy(*PRODUCT_MONTH)
        .agg(F.collect_list("slot").alias("slots"), F.avg("y").alias("y"))
        .drop(*PRODUCT_MONTH)
    )
    effects = array_literal([0.0] * len(retailer_ids), DOUBLE)
    for _ in range(sweeps):
        total_effect = F.aggregate(
            "slots", F.lit(0.0), lambda acc, idx: acc + effects[idx]
        )
        levels = markets.withColumn(
            "level", F.col("y") - total_effect / F.size("slots")
        )
        mean_levels = dict(
            levels.select(F.explode("slots").alias("slot"), "level")
            .groupBy("slot")
            .avg("level")
            .collect()
        )
        effects = array_literal(
            [mean - mean_levels[idx] for idx, mean in enumerate(means)], DOUBLE
        )
    return retailers.join(retailer_index, "retailer").withColumn(
        "effect", effects[F.col("slot")]
    )


def _fit_effects_with_joins(
    cells: DataFrame, retailers: DataFrame, sweeps: int
) -> DataFrame:
    """Fit the same effects with joins, which scales to any number of retailers but shuffles the cells every sweep."""
    level = F.avg(F.col("y") - F.col("effect")).alias("level")
    effect = F.avg(F.col("y") - F.col("level")).alias("effect")
    effects = retailers.select("retailer", F.lit(0.0).alias("effect"))
    for _ in range(sweeps):
        levels = cells.join(effects, "retailer").groupBy(*PRODUCT_MONTH).agg(level)
        effects = checkpoint(
            cells.join(levels, PRODUCT_MONTH).groupBy("retailer").agg(effect)
        )
    return retailers.join(effects, "retailer")
