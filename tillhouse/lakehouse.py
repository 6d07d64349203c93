"""Lakehouse tables for a single retail chain, stored under one root directory."""

from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillhouse.operators.cleaning import deduplicate_by_arrival
from tillhouse.schemas import (
    BRONZE,
    CANCEL_LEDGER,
    DIMENSIONS,
    LINE_POSITION,
    SILVER,
    build_schema,
)
from tillhouse.sources.catalog import Namespace
from tillhouse.sources.reporting import (
    ReportingStore,
    ReportingDatabase,
    ParquetReportingStore,
)
from tillhouse.sources.versioned import VersionedTable


class Lakehouse:
    """Table handles. Creating them does no file I/O; each table is created on its first commit.

    Every commit to either of the ``layers`` (bronze and silver) also syncs its catalog table.
    """

    def __init__(self, spark: SparkSession, root: str, namespace: str = "retail"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.namespace = Namespace(spark, namespace, self.path("catalog"))
        self.bronze = self.table("sales_bronze", BRONZE, partition_by="file_hour")
        self.silver = self.table(
            "sales_silver", SILVER, partition_by="event_date", flag="is_cancelled"
        )
        self.layers = {"sales_bronze": self.bronze, "sales_silver": self.silver}
        for name, layer in self.layers.items():
            layer.after_commit.append(partial(self.namespace.mirror, name, layer))
        self.cancel_ledger = self.table(
            "cancel_ledger", CANCEL_LEDGER, partition_by="id_bucket"
        )
        self.dimensions = {
            name: self.table(name, build_schema(schema, line_position=LINE_POSITION))
            for name, schema in DIMENSIONS.items()
        }
        self.results = ParquetReportingStore(spark, self.path("results"))

    @cached_property
    def reporting(self) -> ReportingStore:
        """The store for published marts: the configured database, falling back to ``results``."""
        return ReportingDatabase.configured(self.spark) or self.results

    def path(self, name: str) -> str:
        """Return the path of a directory under the root."""
        return f"{self.root}/{name}"

    def table(self, name: str, schema: StructType, **table_options) -> VersionedTable:
        """Return a handle to a versioned table under the root."""
        return VersionedTable(self.spark, self.path(name), schema, **table_options)

    def logbook(self, name: str) -> VersionedTable:
        """Return a metadata-only table whose commits record a job's progress."""
        return self.table(name, StructType())

    def dimension(self, name: str) -> DataFrame:
        """Read a dimension deduplicated on its join key, keeping the first row in file order."""
        columns = DIMENSIONS[name].names
        return deduplicate_by_arrival(
            self.dimensions[name].read(), columns, key=columns[0]
        )

    def store_list(self) -> DataFrame:
        """Return the stores for validation. Raise if not loaded, as every row would be rejected."""
        if not self.dimensions["stores"].exists():
            raise FileNotFoundError(
                f"{self.root} has no store list yet; load the dimensions first"
            )
        return self.dimension("stores")

    def register_tables(self) -> None:
        """Register both layers in the catalog, even if empty. Required without a metastore."""
        for name, layer in self.layers.items():
            self.namespace.mirror(name, layer)

    def register_views(self) -> None:
        """Register temp views for the current layers, their histories and the dimensions."""
        for name, table in self.layers.items():
            table.read().createOrReplaceTempView(name)
            table.history().createOrReplaceTempView(f"{name}_history")
        for name in DIMENSIONS:
            self.dimension(name).createOrReplaceTempView(name)
