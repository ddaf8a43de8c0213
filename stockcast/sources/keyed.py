"""Stored tables with one row per key, for streaming jobs that upsert a few rows at a time."""

import json
from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stockcast.schemas import FLAG, LONG, TEXT, extend_schema
from stockcast.sources import files
from stockcast.sources.layered import LAYOUT_FILE, LayeredTable
from stockcast.sources.tables import DELETED_COLUMN, WRITE_VERSION_COLUMN, Table

BUCKET_COLUMN = "bucket"

_KEYS_FILE = "keys.json"


class KeyedTable:
    """A merge-on-read table that returns the latest record for each key.

    Changes are appended, so write cost is independent of table size. Compaction merges accumulated
    changes without rewriting older, larger files.

    Args:
        bucket: a partition expression over the key columns, which lets reads prune to specific buckets.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str],
        bucket: Column | None = None,
    ) -> None:
        self.path = path
        self.schema = schema
        self.keys = list(keys)
        self._bucket = bucket
        partition_columns = {} if bucket is None else {BUCKET_COLUMN: TEXT}
        self._changes = Table(
            spark,
            path,
            extend_schema(
                schema,
                **{DELETED_COLUMN: FLAG, WRITE_VERSION_COLUMN: LONG},
                **partition_columns,
            ),
            *partition_columns,
        )

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "KeyedTable":
        """Open an existing table for reading, using its stored schema and keys."""
        table = Table.open(spark, path)
        fields = [
            field
            for field in table.schema
            if field.name
            not in (DELETED_COLUMN, WRITE_VERSION_COLUMN, table.partition_by)
        ]
        keys = json.loads(files.read_text(spark, f"{path}/{_KEYS_FILE}"))
        return cls(
            spark,
            path,
            StructType(fields),
            keys,
            F.col(BUCKET_COLUMN) if table.partition_by else None,
        )

    def exists(self) -> bool:
        return self._changes.exists()

    def read(self, buckets: Collection[str] | None = None) -> DataFrame:
        return (
            self._last_written(self._changes.read(buckets))
            .filter(~F.col(DELETED_COLUMN))
            .select(*self.schema.names)
        )

    def upsert(self, changes_df: DataFrame) -> DataFrame:
        """Upsert one row per key, or delete the key where ``DELETED_COLUMN`` is true.

        Replaying the most recent changes is idempotent. Returns the changes as stored.
        """
        version = self._changes.version() + 1
        if version == 1:
            files.create_text_file_atomically(
                changes_df.sparkSession,
                f"{self.path}/{_KEYS_FILE}",
                json.dumps(self.keys),
            )
        is_deleted = (
            F.col(DELETED_COLUMN)
            if DELETED_COLUMN in changes_df.columns
            else F.lit(False)
        )
        versioned_df = changes_df.select(
            *self.schema.names,
            is_deleted.alias(DELETED_COLUMN),
            F.lit(version).cast(LONG).alias(WRITE_VERSION_COLUMN),
        )
        stored_df = self._changes.append(
            versioned_df
            if self._bucket is None
            else repartition_by_bucket(versioned_df, self._bucket)
        )
        self._changes.compact(self._last_written)
        return stored_df.select(*self.schema.names, DELETED_COLUMN)

    def _last_written(self, changes_df: DataFrame) -> DataFrame:
        value_columns = [name for name in changes_df.columns if name not in self.keys]
        return changes_df.groupBy(*self.keys).agg(
            *(
                F.max_by(name, WRITE_VERSION_COLUMN).alias(name)
                for name in value_columns
            )
        )


def repartition_by_bucket(df: DataFrame, bucket: Column) -> DataFrame:
    """Add ``BUCKET_COLUMN`` and rebalance by it to write few files per bucket. Large buckets are split."""
    return df.withColumn(BUCKET_COLUMN, bucket).hint("rebalance", BUCKET_COLUMN)


def read_stored_table(spark: SparkSession, path: str) -> DataFrame:
    """Read the current rows of any table that a batch or streaming job has written to ``path``."""
    classes_by_marker = {_KEYS_FILE: KeyedTable, LAYOUT_FILE: LayeredTable}
    table_class = next(
        (
            cls
            for marker, cls in classes_by_marker.items()
            if files.exists(spark, f"{path}/{marker}")
        ),
        Table,
    )
    return table_class.open(spark, path).read()
