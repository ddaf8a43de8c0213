"""Spark runtime helpers: session setup, shared storage, partition sizing and concurrent job submission."""

import math
import tempfile
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from stockcast.errors import ConfigurationError
from stockcast.sources import files

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_TASK_ROWS_CONF = "spark.stockcast.maxTaskRows"
DEFAULT_MAX_TASK_ROWS = 1_000_000
MAX_CONCURRENT_JOBS = 8

_MIN_TASK_ROWS = 20_000

# Performance tuning only; these settings do not affect results.
SESSION_SETTINGS = {
    # Let the feed join reuse the partitioning by product, which avoids one shuffle of the panel.
    "spark.sql.requireAllClusterKeysForCoPartition": "false",
    # Optimize skewed joins even if that introduces an extra shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Keep the streaming state (every order ID seen so far) on disk instead of on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession tuned for these jobs. ``settings`` override the library defaults."""
    builder = SparkSession.builder.appName("stockcast").config(
        map={**SESSION_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def shared_folder(spark: SparkSession) -> str:
    """The folder that all executors can reach, as named by ``spark.checkpoint.dir``.

    Only a session on a single machine may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder is None and not sc.master.startswith("local"):
        raise ConfigurationError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder or tempfile.mkdtemp(prefix="stockcast-"))
    return (folder or sc.getCheckpointDir()).rstrip("/")


def new_run_folder(spark: SparkSession, job_name: str) -> str:
    """Return a unique path for this run under the shared folder."""
    return f"{shared_folder(spark)}/stockcast/runs/{job_name}-{uuid.uuid4().hex}"


def scratch_folder(spark: SparkSession, name: str) -> str:
    """Create an empty temporary folder under the shared folder. It is deleted when the application exits."""
    return files.create_temp_folder(
        spark, f"{shared_folder(spark)}/stockcast/scratch/{name}"
    )


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to the shared folder so that the result survives executor loss."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def stage_to_parquet(rows: DataFrame, name: str) -> DataFrame:
    """Materialize ``rows`` as Parquet in a :func:`scratch_folder` and read them back.

    Unlike a checkpoint, this supports column pruning and row group skipping, but it does not preserve
    the partitioning.
    """
    spark = rows.sparkSession
    folder = scratch_folder(spark, name)
    rows.write.parquet(folder, "append")
    return spark.read.schema(rows.schema).parquet(folder)


def max_task_rows(spark: SparkSession) -> int:
    """Return the maximum number of rows that one task should process in a group or partition."""
    return int(spark.conf.get(MAX_TASK_ROWS_CONF, str(DEFAULT_MAX_TASK_ROWS)))


def choose_num_partitions(spark: SparkSession, num_rows: int) -> int:
    """Choose a partition count that uses the available cores without creating oversized or tiny tasks.

    Spark sizes partitions by compressed bytes, and duplicate rows compress to almost nothing, so jobs
    that may see many duplicates size their partitions by row count instead. The minimum is two, so that
    a small trial run gets the same query plan as a full run.
    """
    parallelism = min(
        spark.sparkContext.defaultParallelism, math.ceil(num_rows / _MIN_TASK_ROWS)
    )
    return max(parallelism, math.ceil(num_rows / max_task_rows(spark)), 2)


def repartition_by_keys(
    rows: DataFrame, keys: Sequence[str], num_rows: int
) -> DataFrame:
    """Repartition by ``keys`` into enough partitions to process ``num_rows`` rows within the per-task limit.

    Adaptive execution starts from ``spark.sql.shuffle.partitions`` and coalesces small partitions to about
    one per core. If that could leave too few, an explicit count is passed, which disables coalescing.
    """
    spark = rows.sparkSession
    required = choose_num_partitions(spark, num_rows)
    configured = int(spark.conf.get("spark.sql.shuffle.partitions"))
    if required <= min(configured, spark.sparkContext.defaultParallelism):
        return rows.repartition(*keys)
    # A join would shuffle again if both sides had fewer partitions than spark.sql.shuffle.partitions.
    return rows.repartition(max(required, configured), *keys)


def repartition_to_cores(rows: DataFrame) -> DataFrame:
    """Ensure at least one partition per core, ahead of work that is expensive for its compressed input size."""
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartition(num_cores) if rows.rdd.getNumPartitions() < num_cores else rows
    )


def map_concurrently(
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run ``func`` on each item as independent, concurrent Spark jobs, so short stages don't idle the cluster."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Any]) -> list[Any]:
    """Run zero-argument callables through :func:`map_concurrently` and return their results in order."""
    return map_concurrently(spark, lambda job: job(), jobs)
