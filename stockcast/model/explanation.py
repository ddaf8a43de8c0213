"""Model explainability: per-forecast feature contributions and global permutation importance."""

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from stockcast.functions.logic import asc_nulls_last
from stockcast.functions.measures import deterministic_sum
from stockcast.model.demand import OUTPUT_COL, DemandModel
from stockcast.model.forecast import capped_prediction, prediction
from stockcast.model.registry import StoredModel
from stockcast.operators.ordering import with_row_ids
from stockcast.operators.splits import is_labelled, is_pending
from stockcast.operators.windows import POSITION
from stockcast.runtime import checkpoint, choose_num_partitions
from stockcast.schemas import CELL, DOUBLE, LABEL

# Spark adds the partition index to the seed, so independent random columns need widely spaced seeds.
_SEED_OFFSET = 1 << 32


def explain_pending(model: StoredModel, features_df: DataFrame) -> DataFrame:
    """Return one row per pending forecast and feature, with that feature's contribution to the forecast.

    Each split on a row's decision path changes the output from the parent's mean to the child's, and
    the difference is attributed to the split feature. ``base_output`` and a forecast's ``contribution``
    values therefore sum exactly to the model's output, on the ln(1 + x) scale. ``factor`` is the same
    effect as a multiplier, and ``influence_rank`` is 1 for the largest absolute contribution.
    """
    forest = model.forest()
    inputs = model.encoder.inputs

    @F.pandas_udf(ArrayType(DOUBLE))
    def contributions_udf(batches: Iterator[pd.DataFrame]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series(list(forest.contributions(batch.to_numpy())))

    def build_effect(index: int, name: str) -> Column:
        contribution = F.col("contributions")[index].alias("part")
        value = F.col(name).cast("string").alias("value")
        return F.struct(
            (-F.abs(contribution)).alias("weight"),
            F.lit(name).alias("feature"),
            value,
            contribution,
        )

    pending_df = with_row_ids(
        features_df.where(is_pending()),
        asc_nulls_last([*CELL, POSITION]),
        "forecast_id",
    )
    scored_df = model.score_encoded(model.encoder.encode(pending_df))
    explained_df = scored_df.withColumn(
        "contributions", contributions_udf(F.struct(*model.encoder.columns))
    )
    ranked_df = explained_df.select(
        "forecast_id",
        *CELL,
        capped_prediction(),
        prediction(name="uncapped_prediction"),
        F.lit(forest.base).alias("base_output"),
        F.posexplode(
            F.sort_array(F.array(*map(build_effect, range(len(inputs)), inputs)))
        ).alias("place", "effect"),
    )
    return ranked_df.withColumns(
        {
            "feature": F.col("effect.feature"),
            "value": F.col("effect.value"),
            "contribution": F.col("effect.part"),
            "factor": F.exp("effect.part"),
            "influence_rank": F.col("place") + 1,
        }
    ).drop("place", "effect")


def permutation_importance(
    model: DemandModel, df: DataFrame, seed: int = 0
) -> DataFrame:
    """Return the baseline RMSE on the labelled rows and the RMSE after permuting each feature.

    All variants of a row are scored in one pass. Errors are summed exactly, so features that the model
    ignores tie, and ties are broken by name.
    """
    inputs = model.encoder.inputs
    columns = model.encoder.columns
    encoded_df = checkpoint(
        model.encoder.encode(df.where(is_labelled())).select(LABEL, *columns)
    )
    variant = F.col("variant")
    variants_df = _with_permuted_values(encoded_df, columns, seed).withColumn(
        "variant", F.explode(F.lit(["", *inputs]))
    )
    permuted_df = variants_df.withColumns(
        {
            column: F.when(variant == name, F.col("donor")[column]).otherwise(
                F.col(column)
            )
            for name, column in zip(inputs, columns)
        }
    )
    sse = deterministic_sum((F.col(OUTPUT_COL) - F.col(LABEL)) ** 2)
    rmse_df = (
        model.score_encoded(permuted_df)
        .groupBy("variant")
        .agg(F.sqrt(sse / F.count("*")).alias("rmse"))
    )
    rmse_map_df = rmse_df.agg(
        F.map_from_entries(F.collect_list(F.struct("variant", "rmse"))).alias("rmse")
    )
    rmse = F.col("rmse")
    by_rmse_desc = F.sort_array(
        F.array(
            *(F.struct(-rmse[name], F.lit(name).alias("feature")) for name in inputs)
        )
    )
    return rmse_map_df.select(
        "rmse", F.posexplode(by_rmse_desc["feature"]).alias("place", "feature")
    ).select(
        "feature",
        rmse[""].alias("base_rmse"),
        rmse[F.col("feature")].alias("shuffled_rmse"),
        (F.col("place") + 1).alias("importance_rank"),
    )


def _with_permuted_values(df: DataFrame, columns: list[str], seed: int) -> DataFrame:
    """Add a ``donor`` struct with the values of a random other row, using each row exactly once.

    Rows are randomly partitioned and ordered, then values are shifted cyclically by one within each partition.
    ``df`` must be materialised so that a retried task generates the same random numbers.
    """
    n_partitions = choose_num_partitions(df.sparkSession, df.count() * len(columns))
    random_keys = {
        "ring": (F.rand(seed) * n_partitions).cast("int"),
        "seat": F.rand(seed + _SEED_OFFSET),
    }
    partitioned_df = df.withColumns(random_keys).repartitionById(n_partitions, "ring")
    window = Window.partitionBy("ring").orderBy("seat")
    values = F.struct(*columns)
    return partitioned_df.withColumn(
        "donor", F.coalesce(F.lead(values).over(window), F.first(values).over(window))
    )
