"""Register tables in the Spark catalog so they can be queried by name without this library."""

from urllib.parse import unquote

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from tillhouse.sources.storage import Folder
from tillhouse.sources.versioned import VersionedTable

# Table property that records the published version and the location of its source table.
_PUBLISHED_VERSION_PROPERTY = "tillhouse.shown"
_TABLE = "IDENTIFIER(:table)"


class Namespace:
    """A catalog namespace whose managed tables are stored in a given folder."""

    def __init__(self, spark: SparkSession, name: str, folder: str):
        self.name = name
        self._spark = spark
        self._folder = Folder(spark, folder)

    def full_name(self, table: str) -> str:
        """Return the qualified table name for use with ``spark.table``."""
        return f"{self.name}.{table}"

    def create(self) -> None:
        """Create the namespace in the catalog if it does not exist."""
        self._spark.sql(
            "CREATE NAMESPACE IF NOT EXISTS IDENTIFIER(:name) LOCATION :folder",
            args={"name": self.name, "folder": self._folder.address()},
        )

    def create_table(self, table: str, schema: StructType) -> None:
        """Create the namespace and a managed Parquet table in it if they do not exist.

        Without a metastore, each session starts with an empty catalog. If an earlier session left a
        table folder, it is reused as the table location so that no data is lost.
        """
        self.create()
        location_clause = " LOCATION :folder" if self._folder.exists(table) else ""
        self._run(_create_table_sql(schema) + location_clause, table)

    def point(self, table: str, schema: StructType, folder: str | None = None) -> None:
        """Set a table's location to a Parquet folder, empty by default. No data is moved."""
        if folder is None:
            self._folder.make(table)
        self._run(f"{_create_table_sql(schema)} LOCATION :folder", table, folder)
        self._run("ALTER TABLE IDENTIFIER(:table) SET LOCATION :folder", table, folder)

    def mirror(self, table: str, source: VersionedTable) -> None:
        """Sync an external partitioned table with the current version of ``source``.

        Each changed partition's location is updated atomically. The version is recorded last, so
        the next call catches up after an interruption or in a session with a new catalog.
        """
        current_snapshot = source.snapshot()
        source_uri = source.folder.address()
        published_snapshot = source.snapshot(self._shown_version(table, source))
        target_locations, published_locations = (
            {
                part.value: f"{source_uri}/data/{part.folder}"
                for part in snapshot.partitions
                if part.rows
            }
            for snapshot in (current_snapshot, published_snapshot)
        )
        # An interrupted sync may have partially applied any intermediate version.
        can_sync_incrementally = (
            current_snapshot.version - published_snapshot.version <= 1
        )
        partitions_df = self._spark.sql(
            f"SHOW PARTITIONS {_TABLE}", args={"table": self.full_name(table)}
        )
        existing_partitions = {
            unquote(name.partition("=")[2]) for (name,) in partitions_df.collect()
        }

        def build_partition_spec(value: str) -> str:
            return f"PARTITION ({source.partition_by} = {_sql_literal(value)})"

        alter_clauses = [
            f"DROP {build_partition_spec(value)}"
            for value in existing_partitions - target_locations.keys()
        ]
        alter_clauses += [
            f"{build_partition_spec(value)} SET LOCATION {_sql_literal(target_locations[value])}"
            for value in existing_partitions & target_locations.keys()
            if not can_sync_incrementally
            or target_locations[value] != published_locations.get(value)
        ]
        if new_partitions := target_locations.keys() - existing_partitions:
            partition_clauses = (
                f"{build_partition_spec(value)} LOCATION {_sql_literal(target_locations[value])}"
                for value in new_partitions
            )
            alter_clauses.append(f"ADD {' '.join(partition_clauses)}")
        for clause in (
            *alter_clauses,
            f"SET {_version_property_sql(current_snapshot.version, source_uri)}",
        ):
            self._spark.sql(
                f"ALTER TABLE IDENTIFIER({_sql_literal(self.full_name(table))}) {clause}"
            )

    def _shown_version(self, table: str, source: VersionedTable) -> int:
        """The version that a mirror shows. One that is absent, or of another table, starts at 0."""
        name = self.full_name(table)
        if self._spark.catalog.tableExists(name):
            properties_df = self._spark.sql(
                f"SHOW TBLPROPERTIES {_TABLE}", args={"table": name}
            )
            version, _, source_uri = (
                dict(properties_df.collect())
                .get(_PUBLISHED_VERSION_PROPERTY, "")
                .partition(" ")
            )
            if source_uri == source.folder.address():
                return int(version)
            if not source_uri:
                raise FileExistsError(
                    f"the catalog has another table by the name {name}"
                )
            # The table is external, so dropping it does not delete any data.
            self._run(f"DROP TABLE {_TABLE}", table)
        self.create()
        layout_clause = f"PARTITIONED BY ({source.partition_by}) LOCATION :folder"
        properties_clause = _version_property_sql(0, source.folder.address())
        statement = (
            f"{_create_table_sql(source.schema)} {layout_clause} {properties_clause}"
        )
        self._run(statement, table, source.folder.path("data"))
        return 0

    def _run(self, statement: str, table: str, folder: str | None = None) -> None:
        location_uri = Folder(self._spark, folder or self._folder.path(table)).address()
        self._spark.sql(
            statement, args={"table": self.full_name(table), "folder": location_uri}
        )


def _create_table_sql(schema: StructType) -> str:
    return f"CREATE TABLE IF NOT EXISTS IDENTIFIER(:table) ({schema.toDDL()}) USING parquet"


def _version_property_sql(version: int, source_uri: str) -> str:
    return f"TBLPROPERTIES ('{_PUBLISHED_VERSION_PROPERTY}' = {_sql_literal(f'{version} {source_uri}')})"


def _sql_literal(text: str) -> str:
    """Escape and quote a SQL string literal for clauses that do not support parameter markers."""
    escaped = text.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"
