"""Maps table names to their source systems, so that a single query plan can span all of them."""

from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from functools import partial
from typing import Self

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from stockcast.errors import InputError
from stockcast.operators.panel import Inputs, union_feed_tables
from stockcast.operators.sampling import sample_fraction
from stockcast.runtime import map_concurrently, run_concurrently
from stockcast.schemas import FEED, TABLES, TEXT
from stockcast.sources.conform import conform_to_schema, match_columns
from stockcast.sources.keyed import read_stored_table
from stockcast.sources.warehouse import Warehouse

FEED_PREFIX = "feed"

_FORMATS = ("table", "jdbc", "stored", "parquet", "orc", "csv", "json")


@dataclass(frozen=True)
class Source:
    """Location and read settings of an input table.

    Attributes:
        location: a path, or a table name for the formats 'table' and 'jdbc'.
        format: 'table' for the Spark catalog, 'jdbc' for the warehouse, 'stored' for a table written by
            one of this library's jobs, or any Spark file format. JSON Lines files have no header, so a
            missing column is read as null instead of raising an error.
        options: format-specific reader options.
        fraction: the fraction of rows to sample, for cheaper trial runs.
    """

    location: str
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    fraction: float = 1.0

    @classmethod
    def parse(cls, spec: str) -> Self:
        """Parse ``format:location``, such as 'table:sales.ledger' or 'csv:/in/feed', or a plain Parquet path."""
        prefix, _, location = spec.partition(":")
        return cls(location, prefix) if location and prefix in _FORMATS else cls(spec)


@dataclass(frozen=True)
class Catalog:
    """Reads input tables by name with their declared schemas. Names starting with 'feed' are retailer feeds.

    Attributes:
        seed: the seed for reproducible sampling.
        warehouse: the warehouse for 'jdbc' sources; defaults to the one in the session configuration.
    """

    spark: SparkSession
    sources: Mapping[str, Source]
    seed: int = 7
    warehouse: Warehouse | None = None

    @classmethod
    def of_folder(cls, spark: SparkSession, folder: str) -> Self:
        """Create a catalog that reads each table from ``<folder>/<name>.parquet``, either a file or a folder."""
        return cls(spark, {name: Source(f"{folder}/{name}.parquet") for name in TABLES})

    @classmethod
    def from_config(cls, spark: SparkSession, config: Mapping[str, Mapping]) -> Self:
        """Create a catalog from a mapping of table names to :class:`Source` fields."""
        return cls(spark, {name: Source(**fields) for name, fields in config.items()})

    def with_fractions(self, **fractions: float) -> Self:
        """Return a copy of the catalog with the given sampling fraction for each named table."""
        overrides = {
            name: replace(self._source(name), fraction=fraction)
            for name, fraction in fractions.items()
        }
        return replace(self, sources={**self.sources, **overrides})

    @property
    def feed_names(self) -> list[str]:
        return [name for name in self.sources if name.startswith(FEED_PREFIX)]

    def read(self, name: str) -> DataFrame:
        """Read a table from its source. Raises :class:`InputError` if the table or a column is missing."""
        source = self._source(name)
        schema = FEED if name.startswith(FEED_PREFIX) else TABLES[name]
        try:
            df = self._load(name, source, schema)
        except AnalysisException as error:
            raise InputError(
                f"input '{name}' cannot be read from {source.location}: {error}"
            ) from error
        return sample_fraction(
            conform_to_schema(df, schema, name), source.fraction, self.seed
        )

    def read_all(self, *names: str) -> list[DataFrame]:
        """Read multiple tables, running file listing and column validation concurrently."""
        return map_concurrently(self.spark, self.read, names)

    def feeds(self) -> DataFrame:
        """Union all feeds, recording each row's source in the ``feed`` column."""
        if not self.feed_names:
            raise InputError(
                f"no input is a feed; feed names start with '{FEED_PREFIX}'"
            )
        return union_feed_tables(
            dict(zip(self.feed_names, self.read_all(*self.feed_names)))
        )

    def inputs(self) -> Inputs:
        """Read the ledger, the product and retailer dimensions, and the feeds."""
        read_jobs = (
            partial(self.read, name)
            for name in ("distributor", "product", "retailer_dim")
        )
        return Inputs(*run_concurrently(self.spark, *read_jobs, self.feeds))

    def _source(self, name: str) -> Source:
        if name not in self.sources:
            raise InputError(
                f"input '{name}' is not bound to a source; these are: {sorted(self.sources)}"
            )
        return self.sources[name]

    def _load(self, name: str, source: Source, schema: StructType) -> DataFrame:
        if source.format == "jdbc":
            warehouse = (
                self.warehouse or Warehouse.from_session(self.spark)
            ).with_options(source.options)
            return warehouse.read(source.location, schema)
        if source.format == "stored":
            return read_stored_table(self.spark, source.location)
        reader = self.spark.read
        if source.format == "table":
            return reader.options(**source.options).table(source.location)
        if source.format in ("csv", "json"):
            reader = reader.options(header=True, escape='"', mode="FAILFAST")
        reader = reader.format(source.format).options(**source.options)
        if source.format == "json":
            reader = reader.schema(schema)
        if source.format == "csv":
            header = reader.load(source.location).columns
            reader = reader.schema(
                _reorder_schema_by_header(header, schema, name)
            ).option("enforceSchema", False)
        return reader.load(source.location)


def _reorder_schema_by_header(
    header: list[str], schema: StructType, table_name: str
) -> StructType:
    """Arrange the declared types in header order, because Spark applies a CSV schema by position."""
    types = {
        name: target_field.dataType
        for name, target_field in match_columns(header, schema, table_name).items()
    }
    return StructType([StructField(name, types.get(name, TEXT)) for name in header])
