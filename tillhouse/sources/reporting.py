"""Reporting sinks: a JDBC database or Parquet result tables."""

import json
import logging
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import monotonically_increasing_id
from pyspark.sql.types import StructType

from tillhouse.sources.literals import create_literal_df
from tillhouse.sources.storage import unique_name
from tillhouse.sources.versioned import VersionedTable

log = logging.getLogger(__name__)

JDBC_SETTINGS_PREFIX = "spark.tillhouse.jdbc."
MAX_CONNECTIONS = 8
STAGING_ATTEMPTS = 3

_STAGED_ROW_COLUMN = "staged_row"


class ReportingStore(Protocol):
    """A store of named result tables with atomic writes."""

    def replace(self, name: str, rows: DataFrame) -> int:
        """Replace the table's rows, creating it if needed; return the number of rows written."""

    def append(self, name: str, rows: DataFrame) -> int:
        """Append rows to the table, creating it if needed; return the number of rows written."""

    def read(self, name: str) -> DataFrame:
        """Read the table."""


class ReportingDatabase:
    """Result tables in a JDBC database, named ``<table_prefix><name>``.

    Tasks write to a staging table, and a single transaction then moves the rows into the target.
    The target is never dropped, which preserves its grants and dependent charts. Readers never see
    it empty mid-write, and a task retried after committing cannot duplicate rows. ``options`` are
    passed to Spark's JDBC source.
    """

    def __init__(
        self, spark: SparkSession, url: str, table_prefix: str = "", **options: str
    ):
        self._spark = spark
        self._url = url
        self._prefix = table_prefix
        self._options = options

    @classmethod
    def configured(
        cls, spark: SparkSession, name_prefix: str = ""
    ) -> "ReportingDatabase | None":
        """Return the database configured by the ``spark.tillhouse.jdbc.*`` settings, if any."""
        if not spark.conf.get(f"{JDBC_SETTINGS_PREFIX}url", None):
            return None
        settings = {
            key.removeprefix(JDBC_SETTINGS_PREFIX): value
            for key, value in spark.conf.getAll.items()
            if key.startswith(JDBC_SETTINGS_PREFIX)
        }
        settings["table_prefix"] = settings.get("table_prefix", "") + name_prefix
        return cls(spark, **settings)

    @classmethod
    def embedded(
        cls, spark: SparkSession, name_prefix: str = ""
    ) -> "ReportingDatabase":
        """Use Spark's bundled in-memory Derby database. Tasks can share it only in local mode."""
        disable_log_property = (
            "derby.stream.error.method",
            "java.io.OutputStream.nullOutputStream",
        )
        spark._jvm.System.getProperties().putIfAbsent(*disable_log_property)
        # Disable predicate pushdown: Derby stores text as CLOB, which it cannot compare.
        url = "jdbc:derby:memory:tillhouse;create=true"
        return cls(spark, url, name_prefix, pushDownPredicate="false")

    def replace(self, name: str, rows: DataFrame) -> int:
        """Replace the table's rows, creating it if needed; return the number of rows written."""
        return self._publish(self._prefix + name, rows, clear=True)

    def append(self, name: str, rows: DataFrame) -> int:
        """Append rows to the table, creating it if needed; return the number of rows written."""
        return self._publish(self._prefix + name, rows, clear=False)

    def read(self, name: str) -> DataFrame:
        """Read the table lazily; the result reflects its contents when an action runs."""
        return self._spark.read.jdbc(
            self._url, self._prefix + name, properties=self._options
        )

    def _publish(self, target: str, rows: DataFrame, clear: bool) -> int:
        self._write(
            create_literal_df(self._spark, [], rows.schema.toNullable()),
            target,
            "ignore",
        )
        numbered_df = rows.withColumn(_STAGED_ROW_COLUMN, monotonically_increasing_id())
        for _ in range(STAGING_ATTEMPTS):
            with self._staged(numbered_df) as staging, self._transaction() as txn:
                row_count, distinct_count = txn.counts(
                    f"SELECT COUNT(*), COUNT(DISTINCT {txn.quote(_STAGED_ROW_COLUMN)}) FROM {staging}"
                )
                if row_count != distinct_count:
                    log.warning(
                        "a retried task wrote twice for %s; staging again", target
                    )
                    continue
                if clear:
                    txn.execute(f"DELETE FROM {target}")
                columns = ", ".join(map(txn.quote, rows.columns))
                txn.execute(
                    f"INSERT INTO {target} ({columns}) SELECT {columns} FROM {staging}"
                )
            log.info("%s: %d rows written", target, row_count)
            return row_count
        raise RuntimeError(f"could not stage the rows of {target} without repeats")

    def _write(self, rows: DataFrame, table: str, mode: str) -> None:
        options = {"numPartitions": str(MAX_CONNECTIONS), **self._options}
        rows.write.jdbc(self._url, table, mode, options)

    @contextmanager
    def _staged(self, rows: DataFrame) -> Iterator[str]:
        staging = f"{self._prefix}staging_{unique_name()}"
        self._write(
            create_literal_df(self._spark, [], rows.schema), staging, "errorifexists"
        )
        try:
            self._write(rows, staging, "append")
            yield staging
        finally:
            with self._transaction() as txn:
                txn.execute(f"DROP TABLE {staging}")

    @contextmanager
    def _transaction(self) -> Iterator["_Statements"]:
        java = self._spark._jvm.java
        properties = java.util.Properties()
        for key, value in self._options.items():
            properties.setProperty(key, value)
        connection = java.sql.DriverManager.getConnection(self._url, properties)
        try:
            connection.setAutoCommit(False)
            yield _Statements(connection)
            connection.commit()
        except BaseException:
            connection.rollback()
            raise
        finally:
            connection.close()


class _Statements:
    def __init__(self, connection):
        self._statement = connection.createStatement()
        self._quote = connection.getMetaData().getIdentifierQuoteString()

    def quote(self, column: str) -> str:
        return (
            f"{self._quote}{column.replace(self._quote, self._quote * 2)}{self._quote}"
        )

    def execute(self, sql: str) -> None:
        self._statement.executeUpdate(sql)

    def counts(self, sql: str) -> tuple[int, int]:
        result = self._statement.executeQuery(sql)
        result.next()
        return result.getLong(1), result.getLong(2)


class ParquetReportingStore:
    """Result tables stored as versioned Parquet under one folder, for use without a database."""

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self._root = root

    def replace(self, name: str, rows: DataFrame) -> int:
        """Create or replace the table, including its schema; return the number of rows written."""
        table = self._table(name, rows.schema)
        return table.replace(rows, schema=rows.schema.json()).rows

    def append(self, name: str, rows: DataFrame) -> int:
        """Append rows to the table, creating it if needed; return the number of rows written."""
        table = self._table(name, self._stored_schema(name) or rows.schema)
        count_before = table.snapshot().rows
        return (
            table.append(rows.to(table.schema), schema=table.schema.json()).rows
            - count_before
        )

    def read(self, name: str) -> DataFrame:
        """Read the current version of the table."""
        schema = self._stored_schema(name)
        if schema is None:
            raise FileNotFoundError(f"there is no result table {name} in {self._root}")
        return self._table(name, schema).read()

    def _table(self, name: str, schema: StructType) -> VersionedTable:
        return VersionedTable(self._spark, f"{self._root}/{name}", schema.toNullable())

    def _stored_schema(self, name: str) -> StructType | None:
        schema_json = self._table(name, StructType()).snapshot().summary.get("schema")
        return StructType.fromJson(json.loads(schema_json)) if schema_json else None
