"""Model registry for saving and loading models by name and version."""

import uuid
from dataclasses import asdict, dataclass
from functools import lru_cache

from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import Row, SparkSession

from stockcast.errors import UnknownModelError
from stockcast.model.demand import BoostingParams, DemandModel
from stockcast.model.encoding import LEVEL_MEANS, Encoder
from stockcast.model.ensemble import NODE_SCHEMA
from stockcast.sources.journal import CommitLog

DEFAULT_MODEL = "demand"

# Increment whenever a feature encoding change makes previously stored trees incompatible.
_FORMAT_VERSION = 2


@dataclass(frozen=True)
class StoredModel(DemandModel):
    """A model loaded from the registry."""

    version: int
    folder: str


@dataclass(frozen=True)
class ModelRegistry:
    """Versioned model store. Versions start at 1 per name, are immutable, and appear only once fully written."""

    spark: SparkSession
    root: str

    def latest_version(self, name: str) -> int:
        """Return the latest version of a model, or 0 if there is none."""
        return self._journal(name).latest()

    def version_tagged(self, name: str, tag: str) -> int | None:
        """Return the latest version with the given tag, or None if there is none."""
        commit_log = self._journal(name)
        return next(
            (
                n
                for n in range(commit_log.latest(), 0, -1)
                if commit_log.read(n)["tag"] == tag
            ),
            None,
        )

    def store(self, name: str, model: DemandModel, tag: str | None = None) -> int:
        """Save a model with its category encodings and parameters, and return the new version number."""
        artifact_dir = f"data/{uuid.uuid4().hex}"
        encoder = model.encoder
        model.trees.save(f"{self.root}/{name}/{artifact_dir}/trees")
        encoder.means.write.parquet(f"{self.root}/{name}/{artifact_dir}/level_means")
        metadata = {
            "format": _FORMAT_VERSION,
            "folder": artifact_dir,
            "tag": tag,
            "boosting": asdict(model.boosting),
            "n_training": model.n_training,
            "month_offset": model.month_offset,
            "encoder": {
                key: value for key, value in vars(encoder).items() if key != "means"
            },
        }
        commit_log = self._journal(name)
        version = commit_log.latest() + 1
        while not commit_log.add(version, metadata):
            version += 1
        return version

    def describe(self, name: str, version: int | None = None) -> dict:
        """Return the metadata for a model version (the latest by default) without loading its trees."""
        commit_log = self._journal(name)
        latest = commit_log.latest()
        version = latest if version is None else version
        if latest == 0:
            raise UnknownModelError(f"no model named '{name}' is stored in {self.root}")
        if not 1 <= version <= latest:
            raise UnknownModelError(
                f"model '{name}' has no version {version}; its versions are 1 to {latest}"
            )
        return commit_log.read(version) | {"version": version}

    def load(self, name: str, version: int | None = None) -> StoredModel:
        """Load a model version (the latest by default)."""
        metadata = self.describe(name, version)
        if metadata.get("format") != _FORMAT_VERSION:
            raise UnknownModelError(
                f"version {metadata['version']} of '{name}' has an older format; train it again"
            )
        artifact_dir = f"{self.root}/{name}/{metadata['folder']}"
        means = self.spark.read.schema(LEVEL_MEANS).parquet(
            f"{artifact_dir}/level_means"
        )
        trees, nodes = _load_trees(
            self.spark.sparkContext.applicationId, f"{artifact_dir}/trees"
        )
        return StoredModel(
            encoder=Encoder(means=means, **metadata["encoder"]),
            trees=trees,
            nodes=nodes,
            boosting=BoostingParams(**metadata["boosting"]),
            month_offset=metadata["month_offset"],
            version=metadata["version"],
            folder=artifact_dir,
        )

    def _journal(self, name: str) -> CommitLog:
        return CommitLog(self.spark, f"{self.root}/{name}/versions")


@lru_cache(maxsize=8)
def _load_trees(application_id: str, path: str) -> tuple[GBTRegressionModel, list[Row]]:
    """Load stored trees, cached per application because they are immutable and take several Spark jobs to read."""
    return (
        GBTRegressionModel.load(path),
        SparkSession.active()
        .read.schema(NODE_SCHEMA)
        .parquet(f"{path}/data")
        .collect(),
    )
