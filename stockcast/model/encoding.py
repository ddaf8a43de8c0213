"""Numeric feature encoding for tree models, with support for high-cardinality categoricals.

Spark's ``StringIndexer`` collects every level in one process, and its trees need one bin per level, so
neither scales to product ids. Instead, every categorical feature is target encoded, regardless of cardinality:
each level is replaced by its smoothed mean label from a lookup table. This matches how a tree would order
the levels when searching for a split (Fisher, 1958; Micci-Barreca, 2001).
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockcast.errors import NoTrainingRowsError
from stockcast.functions.measures import finite_or_null
from stockcast.model.binning import value_counts
from stockcast.operators.levels import (
    MISSING_MEASURE,
    PRIOR_ROWS,
    LevelSizes,
    level_totals,
    with_level_values,
)
from stockcast.operators.panel import union_by_name
from stockcast.runtime import checkpoint
from stockcast.schemas import CATEGORICAL_INPUTS, DOUBLE, LABEL, LONG, TEXT, schema_of

LEVEL_MEANS = schema_of(feature=TEXT, category=TEXT, mean=DOUBLE, n=LONG)

# Round the means so that floating-point summation order cannot break ties between levels.
_MEAN_DECIMALS = 6

# A constant dummy feature, so the per-level aggregation also yields the global row count and label sum.
_ALL_ROWS = "all_rows"


@dataclass(frozen=True)
class Encoder:
    """A target encoder for the categorical features, fitted on the training rows.

    Attributes:
        means: the mean label and training row count per level, with schema ``LEVEL_MEANS``.
        mean_sizes: the size of each feature's subset of ``means``, used to choose the join strategy.
        mean_label: the global mean, used as the fallback for null or unseen levels.
        n_rows: the number of training rows.
    """

    inputs: Sequence[str]
    means: DataFrame
    mean_sizes: LevelSizes
    mean_label: float
    n_rows: int

    @classmethod
    def fit(cls, train_df: DataFrame, inputs: Sequence[str]) -> "Encoder":
        """Fit the encoder in one pass over labelled rows. Raises :class:`NoTrainingRowsError` if there are none."""
        categorical = [name for name in inputs if name in CATEGORICAL_INPUTS]
        totals_df = checkpoint(
            level_totals(
                train_df.withColumn(_ALL_ROWS, F.lit("")),
                [*categorical, _ALL_ROWS],
                LABEL,
            )
        )
        stats_df = totals_df.groupBy("feature").agg(
            F.count("*"), F.sum(F.octet_length("category")), F.sum("n"), F.sum("sum")
        )
        stats_by_feature = {row.feature: row[1:] for row in stats_df.collect()}
        if not stats_by_feature:
            raise NoTrainingRowsError(f"no training row has a {LABEL} to learn from")
        *_, n_rows, label_sum = stats_by_feature[_ALL_ROWS]
        mean = F.round(
            (F.col("sum") + PRIOR_ROWS * label_sum / n_rows)
            / (F.col("n") + PRIOR_ROWS),
            _MEAN_DECIMALS,
        )
        means_df = totals_df.filter(F.col("feature") != _ALL_ROWS).select(
            "feature", "category", mean.alias("mean"), "n"
        )
        sizes = {name: stats_by_feature.get(name, (0, 0))[:2] for name in categorical}
        return cls(inputs, means_df, sizes, label_sum / n_rows, n_rows)

    @property
    def columns(self) -> list[str]:
        """The names of the columns that :meth:`encode` adds, in input order."""
        return [encoded_name(name) for name in self.inputs]

    def encode(self, df: DataFrame) -> DataFrame:
        """Add one finite numeric column per feature. Rows with missing or unseen values are kept."""
        joined_df = with_level_values(df, self.means, self.mean_sizes, "mean")
        return joined_df.select(
            *df.columns,
            *(self._encoded(name).alias(encoded_name(name)) for name in self.inputs),
        )

    def value_counts(self, train_df: DataFrame) -> DataFrame:
        """Count the rows this encoder was fitted on by feature index (``input``) and encoded ``value``.

        Level counts are reused from fitting, so only numeric features are scanned and no join is needed.
        """
        numeric_cols = {
            index: self._encoded(name)
            for index, name in enumerate(self.inputs)
            if name not in self.mean_sizes
        }
        count_dfs = [value_counts(train_df, numeric_cols)] if numeric_cols else []
        return union_by_name(
            [*count_dfs, self._level_counts()] if self.mean_sizes else count_dfs
        )

    @property
    def _unknown_level(self) -> Column:
        return F.lit(round(self.mean_label, _MEAN_DECIMALS))

    def _level_counts(self) -> DataFrame:
        """Count rows per encoded value of each categorical feature.

        All rows are first assigned to the fallback value, then each level's count is reassigned to its mean.
        """
        features_df = self.means.sparkSession.tvf.explode(F.lit(list(self.mean_sizes)))
        initial_df = features_df.select(
            "*", self._unknown_level, F.lit(self.n_rows)
        ).toDF("feature", "value", "n")
        deltas_df = self.means.select(
            "feature", F.stack(F.lit(2), self._unknown_level, -F.col("n"), "mean", "n")
        )
        index = (
            (F.array_position(F.lit(list(self.inputs)), F.col("feature")) - 1)
            .cast("int")
            .alias("input")
        )
        return (
            initial_df.union(deltas_df)
            .groupBy(index, "value")
            .agg(F.sum("n").alias("count"))
            .filter(F.col("count") > 0)
        )

    def _encoded(self, name: str) -> Column:
        if name in self.mean_sizes:
            return F.coalesce(f"{name}_mean", self._unknown_level)
        return encode_measure(F.col(name))


def encoded_name(name: str) -> str:
    return f"{name}_encoded"


def encode_measure(value: Column) -> Column:
    return F.coalesce(finite_or_null(value), F.lit(MISSING_MEASURE))
