"""Gradient-boosted trees that predict ln(1 + consumption) from the feature table."""

from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from stockcast.errors import ConfigurationError
from stockcast.functions.measures import finite_or_null
from stockcast.model.binning import thresholds_from_counts
from stockcast.model.boosting import binned_blocks, fit_boosted_trees
from stockcast.model.encoding import Encoder
from stockcast.model.ensemble import as_spark_model, serialize_nodes
from stockcast.model.forest import Forest
from stockcast.runtime import map_concurrently
from stockcast.schemas import DOUBLE, LABEL, MODEL_INPUTS

OUTPUT_COL = "output"

_VECTOR_COL = "input_vector"


@dataclass(frozen=True)
class BoostingParams:
    """Gradient boosting hyperparameters. A depth of 5 allows up to 32 leaves."""

    trees: int = 100
    learning_rate: float = 0.1
    max_depth: int = 5
    min_leaf_rows: int = 20
    bins: int = 255
    seed: int = 0

    def __post_init__(self) -> None:
        for name, minimum in {
            "trees": 1,
            "max_depth": 0,
            "min_leaf_rows": 1,
            "bins": 2,
        }.items():
            if getattr(self, name) < minimum:
                raise ConfigurationError(f"{name} must be at least {minimum}")
        if not 0 < self.learning_rate <= 2:
            raise ConfigurationError("learning_rate must be above 0 and at most 2")


@dataclass(frozen=True)
class DemandModel:
    """A fitted tree ensemble and the encoder it was trained with.

    Attributes:
        trees: the ensemble in Spark ML format, used for persistence. Scoring uses :meth:`forest`.
        month_offset: the month offset of the training features. Scoring must use the same offset.
    """

    encoder: Encoder
    trees: GBTRegressionModel
    nodes: Sequence[tuple[int, Row]] = field(repr=False)
    boosting: BoostingParams
    month_offset: int = field(default=0, kw_only=True)

    @property
    def mean_label(self) -> float:
        return self.encoder.mean_label

    @property
    def n_training(self) -> int:
        return self.encoder.n_rows

    def forest(self) -> Forest:
        """Return the trees as arrays, whose size depends on the hyperparameters and not on the data."""
        return Forest.of(self.nodes, self.trees.treeWeights, self.boosting.max_depth)

    def thresholds_on(self, name: str) -> list[float]:
        """Return a feature's split thresholds across all trees, ascending. There are fewer thresholds than bins."""
        inputs = self.encoder.inputs
        return (
            self.forest().thresholds_on(inputs.index(name)).tolist()
            if name in inputs
            else []
        )

    def score(self, rows: DataFrame, name: str = OUTPUT_COL) -> DataFrame:
        """Add the model's output, on the ln(1 + x) scale, to every row."""
        return self.score_encoded(self.encoder.encode(rows), name).select(
            *rows.columns, name
        )

    def score_encoded(self, encoded_df: DataFrame, name: str = OUTPUT_COL) -> DataFrame:
        """Like :meth:`score`, for rows already transformed by this model's encoder."""
        forest = self.forest()

        @F.arrow_udf(DOUBLE)
        def predict_udf(*inputs: pa.Array) -> pa.Array:
            return pa.array(
                forest.outputs(np.array([column.to_numpy() for column in inputs]).T)
            )

        return encoded_df.withColumn(name, predict_udf(*self.encoder.columns))


@dataclass(frozen=True)
class TrainingSet:
    """Labelled rows and their fitted encoder, reusable across model fits."""

    encoder: Encoder
    labelled: DataFrame

    @classmethod
    def of(
        cls, rows: DataFrame, inputs: Sequence[str] = tuple(MODEL_INPUTS)
    ) -> "TrainingSet":
        """Build a training set from the labelled rows. ``rows`` is scanned repeatedly and should be materialised."""
        labelled_df = rows.filter(finite_or_null(F.col(LABEL)).isNotNull()).select(
            LABEL, *inputs
        )
        return cls(Encoder.fit(labelled_df, inputs), labelled_df)

    @property
    def examples(self) -> DataFrame:
        """The label and encoded features. Not persisted, since each fit reads them only once."""
        return self.encoder.encode(self.labelled).select(LABEL, *self.encoder.columns)

    def fit(self, boosting: BoostingParams) -> DemandModel:
        """Fit a model. The first tree fits the label; later trees fit residuals and are scaled by the learning rate."""
        return self._boosted(boosting, *self._binned(boosting.bins, boosting.seed))

    def fit_all(self, candidates: Sequence[BoostingParams]) -> list[DemandModel]:
        """Fit one model per candidate concurrently, binning the rows once per distinct (bins, seed) pair."""
        binned = {
            key: self._binned(*key)
            for key in {(params.bins, params.seed) for params in candidates}
        }
        return map_concurrently(
            self.labelled.sparkSession,
            lambda params: self._boosted(params, *binned[params.bins, params.seed]),
            candidates,
        )

    def _binned(self, bins: int, seed: int) -> tuple[RDD, list[np.ndarray]]:
        n_rows = self.encoder.n_rows
        counts_df = self.encoder.value_counts(self.labelled)
        thresholds = thresholds_from_counts(
            counts_df, len(self.encoder.inputs), n_rows, bins, seed
        )
        return binned_blocks(self.examples, n_rows, thresholds), thresholds

    def _boosted(
        self, boosting: BoostingParams, blocks: RDD, thresholds: list[np.ndarray]
    ) -> DemandModel:
        learning_rates = [1.0] + [float(boosting.learning_rate)] * (boosting.trees - 1)
        trees = fit_boosted_trees(
            blocks,
            thresholds,
            learning_rates,
            boosting.max_depth,
            boosting.min_leaf_rows,
        )
        column_params = {
            "featuresCol": _VECTOR_COL,
            "labelCol": LABEL,
            "predictionCol": "tree_sum",
        }
        nodes = serialize_nodes(trees, thresholds)
        spark_model = as_spark_model(
            self.labelled.sparkSession,
            nodes,
            learning_rates,
            len(thresholds),
            column_params,
        )
        return DemandModel(self.encoder, spark_model, nodes, boosting)


def fit_model(
    rows: DataFrame,
    boosting: BoostingParams = BoostingParams(),
    inputs: Sequence[str] = tuple(MODEL_INPUTS),
) -> DemandModel:
    """Fit the encoder and trees on the labelled rows. Raises :class:`NoTrainingRowsError` if there are none."""
    return TrainingSet.of(rows, inputs).fit(boosting)


def with_feature_vector(encoded_df: DataFrame, encoder: Encoder) -> DataFrame:
    """Assemble the encoded features into the vector column that Spark ML expects."""
    return VectorAssembler(inputCols=encoder.columns, outputCol=_VECTOR_COL).transform(
        encoded_df
    )
