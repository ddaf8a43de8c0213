"""Access to a directory of tables and the storage locations for its models and results."""

from pyspark.sql import DataFrame, SparkSession

from stockcast import __version__
from stockcast.jobs.scoring import model_and_features
from stockcast.jobs.training import ensure_trained, stage_features
from stockcast.model.registry import DEFAULT_MODEL, ModelRegistry, StoredModel
from stockcast.operators.features import derive_features
from stockcast.runtime import new_run_folder, shared_folder
from stockcast.schemas import INPUT_NAMES
from stockcast.sources import files
from stockcast.sources.catalog import Catalog
from stockcast.sources.tables import Table

MODEL_DIR_CONF = "spark.stockcast.modelDir"


class Dataset(Catalog):
    """A catalog with access to its features and stored model."""

    def features(self, month_offset: int = 0) -> DataFrame:
        return derive_features(self.inputs(), month_offset)

    def staged_features(self, month_offset: int = 0) -> DataFrame:
        return stage_features(self, month_offset)

    def registry(self) -> ModelRegistry:
        """Open the registry set by ``MODEL_DIR_CONF``, defaulting to a shared path keyed by input fingerprint."""
        root = self.spark.conf.get(MODEL_DIR_CONF, None)
        if root is None:
            fingerprint = files.compute_fingerprint(
                self.spark, (self.sources[name].location for name in INPUT_NAMES)
            )
            root = f"{shared_folder(self.spark)}/stockcast/models/{__version__}-{fingerprint}"
        return ModelRegistry(self.spark, root)

    def model(self, features: DataFrame | None = None) -> StoredModel:
        """Load the latest demand model. If none exists, train one first, using the staged ``features`` if given."""
        registry = self.registry()
        return registry.load(
            DEFAULT_MODEL, ensure_trained(self, registry, features=features)
        )

    def model_and_features(
        self, year: int | None = None
    ) -> tuple[StoredModel, DataFrame]:
        return model_and_features(self, self.registry(), year=year)


def open_dataset(spark: SparkSession, data_dir: str) -> Dataset:
    return Dataset.of_folder(spark, data_dir)


def materialize_table(
    df: DataFrame, job_name: str, partition_by: str | None = None
) -> DataFrame:
    """Write ``df`` to a new table in the shared directory and read it back."""
    return Table.holding(
        df, new_run_folder(df.sparkSession, job_name), partition_by
    ).read()
