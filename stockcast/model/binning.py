"""Equal-frequency binning to find candidate split thresholds for each feature."""

from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockcast.operators.sampling import uniform_draw

_MIN_COLLECTED_VALUES = 10_000


def compute_split_thresholds(
    df: DataFrame, columns: Sequence[str], n_rows: int, bins: int, seed: int
) -> list[np.ndarray]:
    """Return ascending thresholds that split each column into at most ``bins`` roughly equal-frequency bins."""
    counts_df = value_counts(df, dict(enumerate(map(F.col, columns))))
    return thresholds_from_counts(counts_df, len(columns), n_rows, bins, seed)


def value_counts(df: DataFrame, feature_cols: Mapping[int, Column]) -> DataFrame:
    """Count rows by feature index (``input``) and ``value``."""
    pairs = (
        F.struct(F.lit(index).alias("input"), value.alias("value"))
        for index, value in feature_cols.items()
    )
    return df.select(F.inline(F.array(*pairs))).groupBy("input", "value").count()


def thresholds_from_counts(
    counts_df: DataFrame, n_features: int, n_rows: int, bins: int, seed: int
) -> list[np.ndarray]:
    """Compute each feature's split thresholds from its :func:`value_counts`.

    All rows are counted, but only on the order of ``bins`` squared values per feature are collected: every
    frequent value, plus a deterministic sample of the rare values, weighted to represent all of them.
    """
    rare_cutoff = max(n_rows / max(bins**2, _MIN_COLLECTED_VALUES), 1.0)
    sample = counts_df.filter(
        uniform_draw(["input", "value"], seed) * rare_cutoff < F.col("count")
    ).toArrow()
    feature_ids, values, counts = (
        column.to_numpy() for column in sample.sort_by("value").columns
    )
    weights = np.maximum(counts, rare_cutoff)
    return [
        _equal_frequency_thresholds(
            values[feature_ids == i], weights[feature_ids == i], bins
        )
        for i in range(n_features)
    ]


def _equal_frequency_thresholds(
    values: np.ndarray, weights: np.ndarray, bins: int
) -> np.ndarray:
    """Return the midpoints between sorted values that best approximate evenly spaced weighted quantiles."""
    midpoints = (values[:-1] + values[1:]) / 2
    if len(values) <= bins:
        return midpoints
    cum_weights = np.cumsum(weights).tolist()
    thresholds = []
    target = weight_per_bin = cum_weights[-1] / bins
    for midpoint, cum_weight, next_cum_weight in zip(
        midpoints, cum_weights, cum_weights[1:]
    ):
        if abs(cum_weight - target) < abs(next_cum_weight - target):
            thresholds.append(midpoint)
            target += weight_per_bin
    return np.array(thresholds)
