"""Versioned Parquet tables with atomic commits."""

import uuid
from collections import defaultdict
from collections.abc import Callable, Collection, Iterable, Mapping
from dataclasses import dataclass
from itertools import zip_longest

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stockcast.errors import ConcurrentWriteError, InputError, IntegrityError
from stockcast.sources import files
from stockcast.sources.journal import CommitLog

# Metadata columns of tables that record changes: the tombstone flag and the version that wrote the row.
DELETED_COLUMN = "deleted"
WRITE_VERSION_COLUMN = "written_in"

MIN_FOLDERS_TO_MERGE = 8

_PARTITION_COLUMN = "part"


@dataclass(frozen=True)
class Table:
    """A table stored as Parquet folders under ``<path>/data``, with a commit log that tracks the active ones.

    Uses optimistic concurrency control: a write fails if another one commits while it is running.

    Attributes:
        partition_by: a low-cardinality partition column of integers or strings without special
            characters. A change rewrites only the affected partitions.
        as_of: the version to read and to base the next write on; defaults to the latest.
    """

    spark: SparkSession
    path: str
    schema: StructType
    partition_by: str | None = None
    as_of: int | None = None

    @classmethod
    def holding(
        cls, df: DataFrame, path: str, partition_by: str | None = None
    ) -> "Table":
        """Create or overwrite the table at ``path`` with ``df``."""
        table = cls(df.sparkSession, path, df.schema, partition_by)
        table.replace(df)
        return table

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "Table":
        """Open an existing table using its stored schema and partitioning."""
        commit_log = CommitLog(spark, f"{path}/journal")
        if not commit_log.has(1):
            raise InputError(f"there is no stored table at {path}")
        entry = commit_log.read(1)
        schema = StructType.fromDDL(
            ", ".join(
                f"`{name}` {sql_type}" for name, sql_type in entry["columns"].items()
            )
        )
        return cls(spark, path, schema, entry["partition_by"])

    def version(self) -> int:
        """Return the table version: ``as_of`` if set, otherwise the number of commits."""
        return self._journal.latest() if self.as_of is None else self.as_of

    def pinned(self) -> "Table":
        """Return a snapshot for a single read-modify-write. The write fails if another one commits first."""
        return Table(
            self.spark, self.path, self.schema, self.partition_by, self.version()
        )

    def exists(self) -> bool:
        return self.version() > 0

    def last_batch(self) -> int | None:
        """Return the batch ID of the last commit, which lets a restarted stream detect a replayed batch."""
        return self._entry(self.version())["batch"]

    def read(self, partitions: Collection | None = None) -> DataFrame:
        """Read the current snapshot, optionally pruned to ``partitions``. Later writes don't affect the result."""
        folders = self._entry(self.version())["folders"]
        return self._scan(
            [folder for folder in folders if _is_in_partitions(folder, partitions)]
        )

    def partition_bytes(self) -> dict[str, int]:
        """Return the size in bytes of each partition that has files."""
        return {name: sum(sizes.values()) for name, sizes in self._partitions().items()}

    def superseded_folders(self) -> list[str]:
        """List the data folders that the current version does not reference.

        They are never deleted automatically; an operator may remove them between writes.
        """
        active_folders = {
            folder.split("/")[1] for folder in self._entry(self.version())["folders"]
        }
        all_folders = (
            files.list_subfolders(self.spark, f"{self.path}/data")
            if self.exists()
            else []
        )
        return [
            f"{self.path}/data/{name}"
            for name in all_folders
            if name not in active_folders
        ]

    def append(self, df: DataFrame, batch_id: int | None = None) -> DataFrame:
        """Append ``df`` without rewriting existing data. Returns the appended rows as stored."""
        return self._commit(df, lambda _: False, batch_id)

    def append_new(self, df: DataFrame, key: str) -> DataFrame:
        """Append only the rows whose ``key`` is not already in the table."""
        snapshot = self.pinned()
        if snapshot.exists():
            df = df.join(snapshot.read().select(key).distinct(), key, "left_anti")
        return snapshot.append(df)

    def replace(self, df: DataFrame, partitions: Collection | None = None) -> DataFrame:
        """Overwrite the whole table, or only ``partitions``, with ``df``. Returns the new rows as stored."""
        return self._commit(
            df, lambda folder: _is_in_partitions(folder, partitions), None
        )

    def compact(self, merge: Callable[[DataFrame], DataFrame] = lambda df: df) -> None:
        """Compact the small folders accumulated in each partition into one, applying ``merge`` to their rows.

        A folder is rewritten only together with newer folders of at least the same total size, so both the
        folder count and write amplification grow logarithmically with the number of appends.
        """
        snapshot = self.pinned()
        if folders_to_compact := {
            folder
            for sizes in snapshot._partitions().values()
            for folder in _select_folders_to_compact(sizes)
        }:
            compacted_df = merge(snapshot._scan(folders_to_compact)).hint(
                "rebalance", *filter(None, [self.partition_by])
            )
            snapshot._commit(
                compacted_df, folders_to_compact.__contains__, snapshot.last_batch()
            )

    def _partitions(self) -> dict[str, dict[str, int]]:
        """Return each partition's folder sizes in bytes, ordered from oldest to newest."""
        partitions = defaultdict(dict)
        for folder, num_bytes in _get_folder_sizes(self._entry(self.version())).items():
            partitions[_get_partition_value(folder)][folder] = num_bytes
        return partitions

    @property
    def _journal(self) -> CommitLog:
        return CommitLog(self.spark, f"{self.path}/journal")

    def _entry(self, version: int) -> dict:
        if version == 0:
            return {"folders": [], "batch": None}
        entry = self._journal.read(version)
        self._require_columns(entry["columns"], "the stored rows")
        if entry["partition_by"] != self.partition_by:
            raise IntegrityError(
                f"table {self.path} is filed by {entry['partition_by']}, not by {self.partition_by}"
            )
        return entry

    def _require_columns(self, actual_types: dict[str, str], description: str) -> None:
        if actual_types != _get_column_types(self.schema):
            raise IntegrityError(
                f"table {self.path} declares {_get_column_types(self.schema)}, but {description} have {actual_types}"
            )

    def _commit(
        self, df: DataFrame, is_replaced: Callable[[str], bool], batch_id: int | None
    ) -> DataFrame:
        self._require_columns(_get_column_types(df.schema), "the new rows")
        version = self.version()
        retained_sizes = {
            folder: num_bytes
            for folder, num_bytes in _get_folder_sizes(self._entry(version)).items()
            if not is_replaced(folder)
        }
        new_folders = self._write(df.select(*self.schema.names))
        sizes = retained_sizes | {
            folder: files.size(self.spark, f"{self.path}/{folder}")
            for folder in new_folders
        }
        layout = {
            "columns": _get_column_types(self.schema),
            "partition_by": self.partition_by,
        }
        entry = layout | {
            "folders": list(sizes),
            "bytes": list(sizes.values()),
            "batch": batch_id,
        }
        if not self._journal.add(version + 1, entry):
            raise ConcurrentWriteError(
                f"table {self.path} was changed by another writer; run the job again"
            )
        return self._scan(new_folders)

    def _write(self, df: DataFrame) -> list[str]:
        folder = f"data/{uuid.uuid4().hex}"
        path = f"{self.path}/{folder}"
        if self.partition_by is None:
            df.write.parquet(path)
            return [folder]
        df.withColumn(_PARTITION_COLUMN, F.col(self.partition_by)).write.partitionBy(
            _PARTITION_COLUMN
        ).parquet(path)
        return [f"{folder}/{name}" for name in files.list_subfolders(self.spark, path)]

    def _scan(self, folders: Iterable[str]) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(
            *(f"{self.path}/{folder}" for folder in folders)
        )


def _get_column_types(schema: StructType) -> dict[str, str]:
    return {field.name: field.dataType.simpleString() for field in schema}


def _get_folder_sizes(entry: dict) -> dict[str, int]:
    return dict(zip_longest(entry["folders"], entry.get("bytes", ()), fillvalue=0))


def _get_partition_value(folder: str) -> str:
    return folder.partition(f"/{_PARTITION_COLUMN}=")[2]


def _is_in_partitions(folder: str, partitions: Collection | None) -> bool:
    return partitions is None or _get_partition_value(folder) in map(str, partitions)


def _select_folders_to_compact(sizes: Mapping[str, int]) -> list[str]:
    """Select the oldest folder that is no larger than all newer ones combined, plus those newer folders.

    Returns an empty list if that would select fewer than ``MIN_FOLDERS_TO_MERGE`` folders.
    """
    folders = list(sizes)
    newer_bytes = sum(sizes.values())
    for index, folder in enumerate(folders[: 1 - MIN_FOLDERS_TO_MERGE]):
        newer_bytes -= sizes[folder]
        if sizes[folder] <= newer_bytes:
            return folders[index:]
    return []
