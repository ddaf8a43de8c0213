"""Forecasts several months ahead, each month's forecast serving as the next month's consumption lag."""

import math
from dataclasses import replace

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockcast.functions.logic import array_literal, asc_nulls_last
from stockcast.model.demand import DemandModel
from stockcast.model.encoding import encode_measure, encoded_name
from stockcast.model.forecast import capped_prediction
from stockcast.operators.features import LAG_GROUP, RAW_ALLOCATION, RAW_CONSUMPTION
from stockcast.operators.groups import GroupOps, apply_by_group
from stockcast.operators.joins import BYTES_PER_FIELD, broadcast_if_small
from stockcast.operators.panel import union_by_name
from stockcast.operators.splits import is_pending
from stockcast.operators.states import compute_entry_states
from stockcast.operators.windows import POSITION
from stockcast.runtime import checkpoint
from stockcast.schemas import CELL, DOUBLE

_LAG_COL = "mtd_consumption_lag_1"
_CHAIN_KEYS = [*LAG_GROUP, "chain"]

# A year has no more months to chain; only repeated rows go deeper.
_CALENDAR_DEPTH = 12


def forecast_recursively(model: DemandModel, features: DataFrame) -> DataFrame:
    """Forecast the pending rows, feeding a forecast forward wherever no consumption is booked.

    A row is chained to the row that its lag comes from if that one is pending and has no consumption.
    ``depth`` counts the forecasts that a row rests on. Chains of any length are followed.
    """
    others = [name for name in model.encoder.columns if name != encoded_name(_LAG_COL)]
    pending = model.encoder.encode(features.filter(is_pending())).select(
        *CELL,
        POSITION,
        F.col(_LAG_COL).alias("lag_used"),
        F.struct(*others, RAW_ALLOCATION).alias("inputs"),
        F.when(F.col(RAW_CONSUMPTION).isNull(), F.col(POSITION) + 1).alias(
            "feeds_into"
        ),
    )
    rows = checkpoint(apply_by_group(checkpoint(pending), LAG_GROUP, _assign_chains))
    deepest = rows.agg(F.max("depth")).first()[0] or 0
    is_deep = F.col("depth") > _CALENDAR_DEPTH
    levels = _score_by_depth(
        model, rows.filter(~is_deep), min(deepest, _CALENDAR_DEPTH)
    )
    if deepest > _CALENDAR_DEPTH:
        levels.append(_score_remaining_depths(model, rows.filter(is_deep), levels[-1]))
    return union_by_name(
        level.select(*CELL, "depth", "lag_used", "prediction") for level in levels
    )


def _assign_chains(rows: DataFrame, years: GroupOps) -> DataFrame:
    order = asc_nulls_last([POSITION])
    linked = years.scan(rows, order, lags={"fed": ("feeds_into", 1)})
    numbered = years.scan(
        linked,
        order,
        sums={"chain": (~F.col("fed").eqNullSafe(F.col(POSITION))).cast("long")},
    )
    placed = replace(years, keys=_CHAIN_KEYS).totals(numbered, head=F.min(POSITION))
    depth = (F.col(POSITION) - F.col("head")).cast("int").alias("depth")
    return placed.select(*CELL, "chain", depth, "lag_used", "inputs")


def _score_with_lag(model: DemandModel, rows: DataFrame, lag: Column) -> DataFrame:
    encoded = rows.select(
        "*", "inputs.*", encode_measure(lag).alias(encoded_name(_LAG_COL))
    )
    return model.score_encoded(encoded).select(*rows.columns, capped_prediction())


def _score_by_depth(
    model: DemandModel, rows: DataFrame, deepest: int
) -> list[DataFrame]:
    """The scored rows of each depth. A chain's rows wait in an array beside it, so no depth needs a shuffle."""
    waiting = F.sort_array(
        F.collect_list(F.struct("depth", "calendar_month", "lag_used", "inputs"))
    )
    chains = rows.groupBy(*_CHAIN_KEYS).agg(waiting.alias("waiting"))
    levels = []
    for depth in range(deepest + 1):
        row = F.col("waiting")[0]
        row = row.withField("lag_used", F.log1p("prediction")) if depth else row
        rest = F.slice("waiting", 2, _CALENDAR_DEPTH).alias("waiting")
        due = chains.filter(F.size("waiting") > 0).select(
            *_CHAIN_KEYS, rest, row.alias("row")
        )
        chains = checkpoint(
            _score_with_lag(
                model, due.select(*_CHAIN_KEYS, "waiting", "row.*"), F.col("lag_used")
            ).drop("inputs")
        )
        levels.append(chains)
    return levels


def _score_remaining_depths(
    model: DemandModel, rows: DataFrame, before: DataFrame
) -> DataFrame:
    """Score the rest of the chains that go on after the rows ``before``, without a job for each depth.

    The trees compare a lag with a few thresholds only, so all that matters is between which of them it lies.
    Scoring a row once per interval tells which interval it hands on for each that it may be handed. Those
    tables make a chain a state machine, which many tasks can run side by side.
    """
    ends = model.thresholds_on(_LAG_COL) or [0.0]
    typical_lags = array_literal([*ends, ends[-1] + 1], DOUBLE)
    splits = [-math.inf, *(math.nextafter(end, math.inf) for end in ends), math.inf]

    def handing_on(scored: DataFrame) -> DataFrame:
        lagged = scored.withColumn("next_lag", encode_measure(F.log1p("prediction")))
        bucketed = Bucketizer(
            splits=splits, inputCol="next_lag", outputCol="interval"
        ).transform(lagged)
        return bucketed.withColumn("interval", F.col("interval").cast("int"))

    trials = (
        rows.select("inputs")
        .distinct()
        .select("inputs", F.posexplode(typical_lags).alias("state", "lag"))
    )
    moves = F.sort_array(F.collect_list(F.struct("state", "interval")))[
        "interval"
    ].alias("moves")
    tables = checkpoint(
        handing_on(_score_with_lag(model, trials, F.col("lag")))
        .groupBy("inputs")
        .agg(moves)
    )
    n_tables = tables.count()
    table_bytes = n_tables * (len(splits) + len(model.encoder.inputs)) * BYTES_PER_FIELD
    starts = handing_on(before).withColumn(
        "moves", F.array_repeat("interval", len(ends) + 1)
    )
    steps = union_by_name(
        [starts, rows.join(broadcast_if_small(tables, n_tables, table_bytes), "inputs")]
    )

    place = [*_CHAIN_KEYS, "depth"]
    entered = rows.join(compute_entry_states(steps, _CHAIN_KEYS, "depth"), place)
    scored = checkpoint(
        _score_with_lag(model, entered, typical_lags[F.col("state")]).drop(
            "inputs", "lag_used"
        )
    )
    lags = union_by_name([before, scored]).select(
        *_CHAIN_KEYS, F.col("depth") + 1, F.log1p("prediction")
    )
    return scored.join(lags.toDF(*place, "lag_used"), place)
