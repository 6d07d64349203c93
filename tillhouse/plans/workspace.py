"""An isolated lakehouse and reporting tables for a single plan run."""

import re
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tillhouse.lakehouse import Lakehouse
from tillhouse.session import is_local_mode, get_shared_folder
from tillhouse.sources.reporting import ReportingStore, ReportingDatabase
from tillhouse.sources.storage import unique_name


class Workspace(Lakehouse):
    """A new, empty lakehouse in the shared folder, kept after the run for lazy results to read."""

    def __init__(
        self, spark: SparkSession, name: str | None = None, namespace: str | None = None
    ):
        self.name = name or unique_name()
        root = f"{get_shared_folder(spark)}/tillhouse/{self.name}"
        super().__init__(spark, root, namespace or self.name)

    @classmethod
    def in_namespace(cls, spark: SparkSession, namespace: str) -> "Workspace":
        """Create a workspace in ``namespace``, or in a unique one if a real lakehouse owns it."""
        if spark.catalog.databaseExists(namespace):
            location = spark.catalog.getDatabase(namespace).locationUri
            if not re.search("/tillhouse/t[0-9a-f]{15}/catalog$", location):
                return cls(spark)
        return cls(spark, namespace=namespace)

    @cached_property
    def reporting(self) -> ReportingStore:
        """The configured database, falling back to an embedded one (local mode) or Parquet."""
        prefix = f"{self.name}_"
        if database := ReportingDatabase.configured(self.spark, prefix):
            return database
        if is_local_mode(self.spark):
            return ReportingDatabase.embedded(self.spark, prefix)
        return self.results

    def reopened(self) -> "Workspace":
        """Reopen this workspace from persisted state only, as a separate process would."""
        return Workspace(self.spark, self.name, self.namespace.name)

    def published(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a reporting table with ``df`` and read it back."""
        self.reporting.replace(name, df)
        return self.reporting.read(name)

    def drop_table(self, name: str) -> None:
        """Drop and purge a catalog table. Safe because a workspace holds only this run's data."""
        self.namespace.create()
        qualified_name = self.namespace.full_name(name)
        self.spark.sql(
            "DROP TABLE IF EXISTS IDENTIFIER(:table) PURGE",
            args={"table": qualified_name},
        )
