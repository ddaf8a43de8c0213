"""Parallel JDBC reads and idempotent inserts for a SQL warehouse."""

import itertools
import math
import re
import uuid
from collections.abc import Mapping, Sequence
from contextlib import closing
from dataclasses import dataclass, field, replace

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StructType

from stockcast.errors import ConfigurationError, InputError, IntegrityError
from stockcast.runtime import checkpoint
from stockcast.schemas import DOUBLE, FLOAT, INT, LONG
from stockcast.sources.conform import conform_to_schema, match_columns

SETTINGS_PREFIX = "spark.stockcast.warehouse."

_SQL_TYPES = {LONG: "BIGINT", INT: "INTEGER", FLOAT: "REAL", DOUBLE: "DOUBLE PRECISION"}
_TRANSFER_OPTIONS = {"fetchsize": "10000", "batchsize": "10000"}
_INSERT_ATTEMPTS = 3


@dataclass(frozen=True)
class Warehouse:
    """A SQL database client. The URL and options may contain credentials, so both are excluded from the repr.

    Attributes:
        url: the JDBC URL, including host and port.
        schema: the database schema that contains the tables.
        connections: the approximate maximum number of concurrent connections per read or write.
        options: connection properties such as ``user``, ``password`` and ``encrypt``, and any of
            Spark's JDBC options.
    """

    spark: SparkSession = field(repr=False)
    url: str = field(repr=False)
    schema: str | None = None
    connections: int = 8
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    @classmethod
    def from_session(cls, spark: SparkSession) -> "Warehouse":
        """Create a client from the ``spark.stockcast.warehouse.*`` settings. Unknown keys become JDBC options."""
        settings = {
            key.removeprefix(SETTINGS_PREFIX): value
            for key, value in spark.conf.getAll.items()
            if key.startswith(SETTINGS_PREFIX)
        }
        if "url" not in settings:
            raise ConfigurationError(
                f"set {SETTINGS_PREFIX}url to the warehouse's JDBC address"
            )
        url = settings.pop("url")
        schema = settings.pop("schema", None)
        return cls(
            spark,
            url,
            schema,
            int(settings.pop("connections", cls.connections)),
            settings,
        )

    @classmethod
    def in_process(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty in-memory Derby database for trial runs.

        Requires local mode, because executors on a cluster cannot reach a database in the driver's JVM.
        """
        if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
            raise ConfigurationError(
                f"set {SETTINGS_PREFIX}url to a database that every executor can reach"
            )
        null_stream_method = "java.io.OutputStream.nullOutputStream"
        spark._jvm.java.lang.System.setProperty(
            "derby.stream.error.method", null_stream_method
        )
        return cls(spark, f"jdbc:derby:memory:stockcast_{uuid.uuid4().hex};create=true")

    @classmethod
    def configured_or_trial(cls, spark: SparkSession) -> "Warehouse":
        """Return the session's configured warehouse, falling back to an in-memory database."""
        is_configured = spark.conf.get(f"{SETTINGS_PREFIX}url", None) is not None
        return cls.from_session(spark) if is_configured else cls.in_process(spark)

    def with_options(self, options: Mapping[str, str]) -> "Warehouse":
        return replace(self, options={**self.options, **options})

    def read(self, table: str, schema: StructType) -> DataFrame:
        """Read a table or view with one partition per connection and conform it to ``schema``.

        The read is range-partitioned on both the first and last integer columns (product and retailer
        for the ledger), so that a popular product or a large retailer does not skew a single partition.
        """
        try:
            source_columns = self._scan(self._qualified(table)).columns
        except (Py4JJavaError, PySparkException) as error:
            raise InputError(
                f"table '{table}' cannot be read from the warehouse"
            ) from error
        matched_fields = match_columns(source_columns, schema, table)
        integer_columns = [
            name
            for name, column in matched_fields.items()
            if isinstance(column.dataType, IntegralType)
        ]
        predicates = self._slices(
            table, list(dict.fromkeys([integer_columns[0], integer_columns[-1]]))
        )
        return conform_to_schema(
            self._scan(self._qualified(table), predicates), schema, table
        )

    def create_table(self, table: str, schema: StructType, primary_key: str) -> None:
        """Create the table if it does not exist. Uses DDL because Spark's JDBC writer cannot declare a primary key."""
        if self._exists(table):
            return
        column_definitions = ", ".join(
            f"{self._quoted(column.name)} {_SQL_TYPES[column.dataType]}"
            + (" NOT NULL PRIMARY KEY" if column.name == primary_key else "")
            for column in schema
        )
        self._execute(f"CREATE TABLE {self._qualified(table)} ({column_definitions})")

    def append(self, df: DataFrame, table: str) -> None:
        """Insert rows from the executors, using one transaction per partition."""
        writer = df.write.option("numPartitions", self.connections)
        writer.jdbc(self.url, self._qualified(table), "append", self._properties())

    def insert_missing(self, df: DataFrame, table: str, primary_key: str) -> None:
        """Insert rows whose primary key is not yet in the table, so that a rerun completes an interrupted write.

        If an executor is lost just after committing, Spark retries the task and violates the primary key
        constraint. The next attempt skips the committed rows and inserts the rest.

        Raises:
            IntegrityError: if a key already exists with different values, in which case nothing is inserted.
        """
        for attempt in range(1, _INSERT_ATTEMPTS + 1):
            missing_df = self._missing(df, table, primary_key)
            try:
                return self.append(missing_df, table)
            except (Py4JJavaError, PySparkException):
                if attempt == _INSERT_ATTEMPTS:
                    raise

    def _missing(self, df: DataFrame, table: str, primary_key: str) -> DataFrame:
        bounds = df.agg(F.min(primary_key), F.max(primary_key)).first()
        in_range_df = self.read(table, df.schema).filter(
            F.col(primary_key).between(*bounds)
        )
        existing_df = in_range_df.select(
            primary_key, F.struct(*df.columns).alias("stored")
        )
        joined_df = checkpoint(
            df.join(existing_df, primary_key, "left").repartition(
                self.connections, primary_key
            )
        )
        conflicting_key = (
            joined_df.filter(F.col("stored") != F.struct(*df.columns))
            .agg(F.min(primary_key))
            .first()[0]
        )
        if conflicting_key is not None:
            raise IntegrityError(
                f"table '{table}' already holds other values under {primary_key} {conflicting_key}"
            )
        return joined_df.filter(F.col("stored").isNull()).select(*df.columns)

    def _slices(self, table: str, partition_columns: Sequence[str]) -> list[str]:
        quoted_columns = [self._quoted(column) for column in partition_columns]
        bounds_sql = ", ".join(
            f"MIN({name}) AS lo{i}, MAX({name}) AS hi{i}"
            for i, name in enumerate(quoted_columns)
        )
        bounds = self._scan(
            f"(SELECT {bounds_sql} FROM {self._qualified(table)}) bounds"
        ).first()
        n_subpartitions = (
            math.isqrt(self.connections) if len(partition_columns) > 1 else 1
        )
        predicates_per_column = [
            build_range_predicates(
                name, int(bounds[2 * i] or 0), int(bounds[2 * i + 1] or 0), count
            )
            for i, (name, count) in enumerate(
                zip(
                    quoted_columns,
                    [self.connections // n_subpartitions, n_subpartitions],
                )
            )
        ]
        return [
            " AND ".join(predicates)
            for predicates in itertools.product(*predicates_per_column)
        ]

    def _scan(self, relation: str, predicates: list[str] | None = None) -> DataFrame:
        return self.spark.read.jdbc(
            self.url, relation, predicates=predicates, properties=self._properties()
        )

    def _exists(self, table: str) -> bool:
        try:
            self._scan(self._qualified(table))
        except (Py4JJavaError, PySparkException):
            return False
        return True

    def _execute(self, statement: str) -> None:
        java = self.spark._jvm.java
        properties = java.util.Properties()
        for key, value in self.options.items():
            properties.setProperty(key, value)
        with closing(
            java.sql.DriverManager.getConnection(self.url, properties)
        ) as connection:
            connection.setAutoCommit(True)
            connection.createStatement().executeUpdate(statement)

    def _properties(self) -> dict[str, str]:
        return {**_TRANSFER_OPTIONS, **self.options}

    def _qualified(self, table: str) -> str:
        return f"{self.schema}.{table}" if self.schema else table

    def _quoted(self, column: str) -> str:
        return self.spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(
            self.url
        ).quoteIdentifier(column)


def build_range_predicates(
    column: str, lower_bound: int, upper_bound: int, count: int
) -> list[str]:
    """Build range predicates for up to ``count`` partitions. Every row matches exactly one, even outside the bounds."""
    boundaries = sorted(
        {
            lower_bound + (upper_bound - lower_bound + 1) * i // count
            for i in range(1, count)
        }
    )
    if not boundaries:
        return ["1 = 1"]
    inner_predicates = [
        f"{column} >= {start} AND {column} < {end}"
        for start, end in itertools.pairwise(boundaries)
    ]
    return [
        f"({column} < {boundaries[0]} OR {column} IS NULL)",
        *inner_predicates,
        f"{column} >= {boundaries[-1]}",
    ]
