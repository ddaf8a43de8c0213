"""Categorical levels (distinct values), kept in DataFrames because product cardinality is unbounded."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockcast.functions.calendar import Period
from stockcast.functions.logic import asc_nulls_last
from stockcast.operators.joins import hint_hash_join, fits_broadcast
from stockcast.operators.ordering import with_ranks
from stockcast.operators.splits import HOLDOUT, is_training
from stockcast.runtime import checkpoint
from stockcast.schemas import (
    CATEGORICAL_INPUTS,
    CELL,
    FEATURES,
    LABEL,
    PRODUCT_MONTH,
    MODEL_INPUTS,
    MONTH,
    PRODUCT_ATTRIBUTES,
    TEXT,
)

# Sentinel for a missing log-transformed measure; lower than log1p of any non-negative quantity.
MISSING_MEASURE = -1.0

# Target encoding smoothing: the weight, in rows, of the global mean when blended with a level's mean label.
PRIOR_ROWS = 20

LevelSizes = Mapping[str, Sequence[int]]
"""Maps each feature to its number of levels and their total string size in bytes."""


def unpivot_levels(
    df: DataFrame, feature_cols: Sequence[str], *id_cols: str
) -> DataFrame:
    """Unpivot to one row per non-null feature value, with ``id_cols``, ``feature`` and a string ``category``."""
    as_strings = df.select(
        *id_cols, *(F.col(name).cast("string") for name in feature_cols)
    )
    return as_strings.unpivot(
        list(id_cols), list(feature_cols), "feature", "category"
    ).filter(F.col("category").isNotNull())


def level_totals(
    df: DataFrame, feature_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Compute the row count ``n`` and the ``sum`` of ``value_col`` per ``feature`` and ``category``.

    Product features and non-product features each have few distinct combinations. Pre-aggregating over these
    two grouping sets means each row is aggregated twice instead of once per feature.
    """
    product_cols = [
        name for name in feature_cols if name in ("productsku", *PRODUCT_ATTRIBUTES)
    ]
    grouping_sets = [
        cols
        for cols in (
            product_cols,
            [name for name in feature_cols if name not in product_cols],
        )
        if cols
    ]
    subtotals = df.groupingSets(grouping_sets, *feature_cols).agg(
        F.count("*").alias("n"), F.sum(value_col).alias("sum")
    )
    by_level = unpivot_levels(subtotals, feature_cols, "n", "sum").groupBy(
        "feature", "category"
    )
    return by_level.agg(F.sum("n").alias("n"), F.sum("sum").alias("sum"))


def level_sizes(levels: DataFrame) -> LevelSizes:
    """Return each feature's level count and string size in bytes. Collects one row per feature to the driver."""
    sizes = levels.groupBy("feature").agg(
        F.count("*"), F.sum(F.octet_length("category"))
    )
    return {
        feature: (n_levels, text_bytes)
        for feature, n_levels, text_bytes in sizes.collect()
    }


def with_level_values(
    df: DataFrame, levels: DataFrame, sizes: LevelSizes, value_col: str
) -> DataFrame:
    """Add ``<feature>_<value_col>`` for each feature in ``sizes``, null where the row's level isn't in ``levels``.

    Joins use the feature columns directly to avoid building a key per row. A broadcast with string keys takes a
    full memory page regardless of its size, so small string features share one that Spark builds only once.
    Features too large to broadcast are joined last, so their shuffle carries the other features' looked-up
    values instead of their strings.
    """
    output_cols = [*df.columns, *(f"{feature}_{value_col}" for feature in sizes)]
    text_cols = [name for name in sizes if FEATURES[name].dataType == TEXT]
    n_cols = len(text_cols)
    text_cols = [
        name
        for name in text_cols
        if fits_broadcast(sizes[name][0] * n_cols, n_cols + 1, sizes[name][1] * n_cols)
    ]
    values = F.array(
        *(
            F.max(F.when(F.col("feature") == name, F.col(value_col)))
            for name in text_cols
        )
    ).alias("_values")
    shared_lookup = (
        levels.filter(F.col("feature").isin(text_cols))
        .groupBy(F.col("category").alias("_level"))
        .agg(values)
    )
    for feature in sorted(
        sizes, key=lambda name: not fits_broadcast(sizes[name][0], 2, sizes[name][1])
    ):
        name, condition = f"{feature}_{value_col}", F.col(feature) == F.col("_level")
        if feature in text_cols:
            joined = df.join(F.broadcast(shared_lookup), condition, "left")
            df = joined.withColumn(
                name, F.get("_values", text_cols.index(feature))
            ).drop("_level", "_values")
        else:
            level = (
                F.col("category").try_cast(FEATURES[feature].dataType).alias("_level")
            )
            feature_lookup = levels.filter(F.col("feature") == feature).select(
                level, F.col(value_col).alias(name)
            )
            df = df.join(
                hint_hash_join(feature_lookup, *sizes[feature]), condition, "left"
            ).drop("_level")
    return df.select(*output_cols)


def index_levels(features: DataFrame, holdout: Period = HOLDOUT) -> DataFrame:
    """Assign each level a zero-based ``code`` and count its total and training rows.

    Codes ascend in numeric order for integer features and in code point order for strings.
    """
    levels = unpivot_levels(
        features.withColumn("training", is_training(holdout)),
        CATEGORICAL_INPUTS,
        "training",
    )
    counts = levels.groupBy("feature", "category").agg(
        F.count("*").alias("n_rows"), F.count_if("training").alias("n_training")
    )
    numeric_key = F.when(
        F.col("feature").isin(CELL), F.col("category").try_cast("long")
    )
    indexed = with_ranks(
        counts.withColumn("number", numeric_key),
        ["feature"],
        asc_nulls_last(["number", "category"]),
        "code",
    )
    return indexed.select("feature", "category", "code", "n_rows", "n_training")


def with_codes(features: DataFrame, levels: DataFrame) -> DataFrame:
    """Add ``<feature>_code`` for each categorical feature. Null and unseen values share one extra code."""
    sizes = dict.fromkeys(CATEGORICAL_INPUTS, (0, 0)) | level_sizes(levels)
    filled_codes = {
        f"{name}_code": F.coalesce(f"{name}_code", F.lit(n_levels))
        for name, (n_levels, _) in sizes.items()
    }
    return with_level_values(features, levels, sizes, "code").withColumns(filled_codes)


def design_matrix(features: DataFrame, levels: DataFrame) -> DataFrame:
    """Build a model-agnostic design matrix with each row's cell key, ``label`` and 17 numeric ``inputs``."""
    inputs = (
        (
            F.col(f"{name}_code").cast("double")
            if name in CATEGORICAL_INPUTS
            else F.coalesce(name, F.lit(MISSING_MEASURE))
        )
        for name in MODEL_INPUTS
    )
    return with_codes(features, levels).select(
        *CELL, F.col(LABEL).alias("label"), F.array(*inputs).alias("inputs")
    )


def product_history_encoding(
    features: DataFrame, holdout: Period = HOLDOUT
) -> DataFrame:
    """Target-encode each product and month as the smoothed mean label of the product's earlier training rows."""
    label = F.when(is_training(holdout), F.col(LABEL))
    monthly = checkpoint(
        features.groupBy(*PRODUCT_MONTH).agg(
            F.count(label).alias("n"), F.sum(label).alias("total")
        )
    )
    global_mean = monthly.select(F.try_divide(F.sum("total"), F.sum("n"))).scalar()
    history_window = (
        Window.partitionBy("productsku")
        .orderBy(*MONTH)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    label_count, label_sum = (
        F.coalesce(F.sum(name).over(history_window), F.lit(0))
        for name in ("n", "total")
    )
    history = monthly.select(
        *PRODUCT_MONTH, label_count.alias("n_earlier"), label_sum.alias("earlier_total")
    )
    encoding = (F.col("earlier_total") + PRIOR_ROWS * global_mean) / (
        F.col("n_earlier") + PRIOR_ROWS
    )
    return history.select(*PRODUCT_MONTH, "n_earlier", encoding.alias("encoding"))
