"""Large stored tables that support small incremental updates without a full rewrite."""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stockcast.operators.joins import null_safe_join
from stockcast.schemas import FLAG, LONG, TEXT, extend_schema
from stockcast.sources import files
from stockcast.sources.tables import DELETED_COLUMN, WRITE_VERSION_COLUMN, Table

LAYOUT_FILE = "layers.json"

# Compact the change layer into the base once it exceeds both this fraction of the base size and this many bytes.
COMPACTION_RATIO = 0.25
COMPACTION_BYTES = 32 * 1024 * 1024

_LAYER_COLUMN = "layer"
_CHANGES = "changes"


class LayeredTable:
    """A merge-on-read table with a base layer and a change layer.

    A change replaces or deletes all rows for its key. Write cost is proportional to the size of the
    change, and reads join only the changed keys to the base.

    Args:
        order: sequence columns of ``schema`` that order the changes to a key. They are also stored for
            deleted keys (tombstones), so the result is the same when changes arrive out of order.
            :meth:`read` excludes them.
        filed_by: a low-cardinality column by which the base layer is partitioned.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str],
        order: Sequence[str] = (),
        filed_by: str | None = None,
    ) -> None:
        self.spark = spark
        self.path = path
        self.schema = schema
        self.keys = list(keys)
        self.order = list(order)
        self.filed_by = filed_by
        self._rows = Table(
            spark,
            path,
            extend_schema(
                schema,
                **{
                    DELETED_COLUMN: FLAG,
                    WRITE_VERSION_COLUMN: LONG,
                    _LAYER_COLUMN: TEXT,
                },
            ),
            _LAYER_COLUMN,
        )

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "LayeredTable":
        """Open an existing table using its stored schema and layout."""
        fields = [
            field
            for field in Table.open(spark, path).schema
            if field.name not in (DELETED_COLUMN, WRITE_VERSION_COLUMN, _LAYER_COLUMN)
        ]
        return cls(
            spark,
            path,
            StructType(fields),
            **json.loads(files.read_text(spark, f"{path}/{LAYOUT_FILE}")),
        )

    def exists(self) -> bool:
        return self._rows.exists()

    def pinned(self) -> "LayeredTable":
        """Return a snapshot for a single read-modify-write. The write fails if another one commits first."""
        snapshot = LayeredTable(
            self.spark, self.path, self.schema, self.keys, self.order, self.filed_by
        )
        snapshot._rows = self._rows.pinned()
        return snapshot

    def read(self) -> DataFrame:
        output_columns = [name for name in self.schema.names if name not in self.order]
        return (
            self._current(self._rows.pinned())
            .filter(~F.col(DELETED_COLUMN))
            .select(*output_columns)
        )

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with ``df``. The ``order`` columns are set to null, so any change counts as newer."""
        self._describe()
        base_df = df.withColumns(
            {name: F.lit(None).cast(self.schema[name].dataType) for name in self.order}
        )
        self._rows.replace(self._stamped(base_df, self._base_layer()))

    def news_among(self, changes_df: DataFrame) -> DataFrame:
        """Return the changes that are newer by ``order`` than the stored rows. Expects one change per key."""
        stored_df = self._current(self._rows.pinned()).filter(
            F.col(self.order[-1]).isNotNull()
        )
        last_seen_df = stored_df.select(
            *self.keys, F.struct(*self.order).alias("_seen")
        )
        is_newer = F.col("_seen").isNull() | (F.struct(*self.order) > F.col("_seen"))
        return (
            null_safe_join(changes_df, last_seen_df, self.keys, "left")
            .filter(is_newer)
            .drop("_seen")
        )

    def change(self, changes_df: DataFrame) -> None:
        """Replace all rows for each key in ``changes_df``. Rows where ``DELETED_COLUMN`` is true are tombstones."""
        self._describe()
        self._rows.append(self._stamped(changes_df, F.lit(_CHANGES)))
        snapshot = Table(
            self.spark, self.path, self._rows.schema, _LAYER_COLUMN
        ).pinned()
        layer_sizes = snapshot.partition_bytes()
        if layer_sizes.pop(_CHANGES, 0) > max(
            COMPACTION_RATIO * sum(layer_sizes.values()), COMPACTION_BYTES
        ):
            snapshot.replace(
                self._current(snapshot).withColumn(_LAYER_COLUMN, self._base_layer())
            )
        else:
            snapshot.compact(self._last_written)

    def _current(self, snapshot: Table) -> DataFrame:
        layers = snapshot.partition_bytes().keys()
        base_df = snapshot.read(layers - {_CHANGES})
        changes_df = snapshot.read([_CHANGES])
        if _CHANGES not in layers:
            return base_df
        unchanged_df = null_safe_join(
            base_df, changes_df.select(*self.keys).distinct(), self.keys, "left_anti"
        )
        return unchanged_df.unionByName(self._last_written(changes_df))

    def _last_written(self, changes_df: DataFrame) -> DataFrame:
        latest_versions_df = changes_df.groupBy(*self.keys).agg(
            F.max(WRITE_VERSION_COLUMN).alias(WRITE_VERSION_COLUMN)
        )
        return null_safe_join(
            changes_df,
            latest_versions_df,
            [*self.keys, WRITE_VERSION_COLUMN],
            "left_semi",
        )

    def _base_layer(self) -> Column:
        return F.concat_ws("_", F.lit("base"), *filter(None, [self.filed_by]))

    def _stamped(self, df: DataFrame, layer: Column) -> DataFrame:
        is_deleted = (
            F.col(DELETED_COLUMN) if DELETED_COLUMN in df.columns else F.lit(False)
        )
        version = F.lit(self._rows.version() + 1).cast(LONG)
        return df.select(
            *self.schema.names,
            is_deleted.alias(DELETED_COLUMN),
            version.alias(WRITE_VERSION_COLUMN),
            layer.alias(_LAYER_COLUMN),
        )

    def _describe(self) -> None:
        if not self.exists():
            layout = {"keys": self.keys, "order": self.order, "filed_by": self.filed_by}
            files.create_text_file_atomically(
                self.spark, f"{self.path}/{LAYOUT_FILE}", json.dumps(layout)
            )
