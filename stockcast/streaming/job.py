"""Query lifecycle management and storage layout shared by all streaming jobs."""

import threading
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from stockcast.sources import files
from stockcast.sources.keyed import KeyedTable
from stockcast.sources.tables import Table

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_SETTINGS_LOCK = threading.Lock()


@dataclass
class StreamJob:
    """Manages a job's streaming queries. Restarting with the same folder resumes from their checkpoints.

    Attributes:
        folder: the root directory for the job's tables, side outputs and checkpoints.
        trigger: arguments for Spark's ``trigger``, such as ``{"availableNow": True}``.
        partitions: the number of shuffle and state partitions, defaulting to the session's setting.
            Spark does not adapt it for stateful queries, and it is fixed by the first run in a folder.
        buckets: the number of buckets per month for the job's lookup data. More buckets reduce how much
            a small micro-batch reads. Also fixed by the first run in a folder.
    """

    folder: str
    trigger: dict = field(default_factory=lambda: {"processingTime": "0 seconds"})
    partitions: int | None = None
    buckets: int = 16
    queries: list[StreamingQuery] = field(default_factory=list)

    def __enter__(self) -> "StreamJob":
        return self

    def __exit__(self, *_: object) -> None:
        for query in self.queries:
            query.stop()

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def buckets_per_month(self, spark: SparkSession) -> int:
        bucket_count_path = self.path("buckets.txt")
        if not files.exists(spark, bucket_count_path):
            files.create_text_file_atomically(
                spark, bucket_count_path, str(self.buckets)
            )
        return int(files.read_text(spark, bucket_count_path))

    def each_batch(
        self,
        df: DataFrame,
        name: str,
        process_batch: Callable[[DataFrame, int], object],
    ) -> None:
        """Call ``process_batch`` with each micro-batch's new or updated rows. A restart may replay the last batch."""
        self._start(
            df.sparkSession,
            df.writeStream.outputMode("update").foreachBatch(process_batch),
            name,
        )

    def keep_current(
        self, changes_df: DataFrame, name: str, keys: Sequence[str]
    ) -> KeyedTable:
        """Materialize a streaming aggregate by upserting each micro-batch into a keyed table."""
        table = KeyedTable(
            changes_df.sparkSession, self.path(name), changes_df.schema, keys
        )
        self.each_batch(changes_df, name, lambda batch_df, _: table.upsert(batch_df))
        return table

    def append_once(
        self,
        df: DataFrame,
        table: Table,
        name: str,
        transform: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Transform and append each micro-batch of a stateless stream, skipping a replayed batch."""

        def append_batch(batch_df: DataFrame, batch_id: int) -> None:
            if table.last_batch() != batch_id:
                table.append(transform(batch_df), batch_id)
                table.compact()

        self.each_batch(df, name, append_batch)

    def set_aside(self, df: DataFrame, name: str) -> None:
        """Write rejected rows exactly once to the Parquet side output ``name``."""
        self._start(
            df.sparkSession,
            df.writeStream.format("parquet").option("path", self.path(name)),
            name,
        )

    def catch_up(self) -> None:
        """Block until all available input is processed. Propagates the exception if a query fails."""
        for query in self.queries:
            query.processAllAvailable()

    def wait(self, poll_seconds: float = 1.0) -> None:
        """Block until all queries terminate or one fails."""
        while not all([query.awaitTermination(poll_seconds) for query in self.queries]):
            pass

    def _start(self, spark: SparkSession, writer: DataStreamWriter, name: str) -> None:
        writer = writer.option(
            "checkpointLocation", self.path(f"progress/{name}")
        ).trigger(**self.trigger)
        # A query copies the session config on start, so the original value can be restored immediately.
        with _SETTINGS_LOCK:
            original_partitions = spark.conf.get(_SHUFFLE_PARTITIONS_KEY)
            spark.conf.set(
                _SHUFFLE_PARTITIONS_KEY, self.partitions or original_partitions
            )
            try:
                self.queries.append(writer.start())
            finally:
                spark.conf.set(_SHUFFLE_PARTITIONS_KEY, original_partitions)
