"""Versioned Parquet tables with a commit log. Spark reads and writes both the data and the log.

Each write creates a new folder for every partition it replaces. The commit log has one row per
version and partition, which points to that partition's folder::

    data/write_id=<id>/<partition column>=<value>/part-*.parquet
    commits/version=<n>/part-*.parquet

Folders are immutable, so readers see a consistent snapshot, a failed job leaves the table
unchanged, and earlier versions stay readable. A table supports one writer at a time.
"""

from collections.abc import Callable, Iterable
from dataclasses import astuple, dataclass, field, replace
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    current_timestamp,
    first,
    greatest,
    lit,
    sort_array,
    substring_index,
    zeroifnull,
)
from pyspark.sql.types import StringType, StructType

from tillhouse.schemas import build_schema
from tillhouse.session import unsorted_writes
from tillhouse.sources.literals import create_literal_df
from tillhouse.sources.storage import Folder, unique_name

# The ``Partition`` fields, followed by the fields shared by all rows of a version.
COMMIT_SCHEMA = """
    partition string, folder string, rows bigint, flagged bigint, delivery int, stamp string,
    compacted boolean, operation string, summary map<string, string>
"""

# Duplicate rows compress extremely well, so a byte limit alone would not keep files balanced.
MAX_ROWS_PER_FILE = 2_000_000


class ConcurrentWriteError(RuntimeError):
    """Another writer changed the table first. Nothing was committed; rerun the job."""


@dataclass(frozen=True)
class Partition:
    """Metadata for a partition in one version. A partition with no folder was loaded but is empty.

    ``delivery`` and ``stamp`` identify the last source file processed for the partition.
    """

    value: str | None
    folder: str | None = None
    rows: int = 0
    flagged: int = 0
    delivery: int | None = None
    stamp: str | None = None
    compacted: bool = False


@dataclass(frozen=True)
class Snapshot:
    """One version of a table. Version 0 is the empty table before any commit."""

    version: int = 0
    partitions: frozenset[Partition] = frozenset()
    summary: dict[str, str] = field(default_factory=dict)

    @property
    def rows(self) -> int:
        """The number of rows in this version."""
        return sum(partition.rows for partition in self.partitions)

    @property
    def flagged(self) -> int:
        """The number of flagged rows in this version."""
        return sum(partition.flagged for partition in self.partitions)

    def bookmark(self, name: str) -> int:
        """The version of another table that this commit noted as dealt with; 0 if none."""
        return int(self.summary.get(name, 0))

    def only(self, values: Iterable[object]) -> list[Partition]:
        """Return the partitions matching the given partition values."""
        target_values = {None if value is None else str(value) for value in values}
        return [
            partition
            for partition in self.partitions
            if partition.value in target_values
        ]

    def overwritten(self, updates: Iterable[Partition]) -> frozenset[Partition]:
        """Return this snapshot's partitions with ``updates`` upserted by partition value."""
        return frozenset(
            {part.value: part for part in (*self.partitions, *updates)}.values()
        )


class VersionedTable:
    """A Parquet table with atomic commits, history and time travel. The first commit creates it.

    ``flag`` names a boolean column whose true values are counted per partition. ``before_commit``
    hooks run after the data is written but before it is visible; ``after_commit`` hooks run once
    it is visible.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: StructType,
        partition_by: str | None = None,
        flag: str | None = None,
    ):
        self.spark = spark
        self.schema = schema
        self.partition_by = partition_by
        self.folder = Folder(spark, root)
        self.before_commit: list[Callable[[], object]] = []
        self.after_commit: list[Callable[[], object]] = []
        self._flag = flag
        self._last_seen = self._last_base = Snapshot()

    def exists(self) -> bool:
        """Return whether the table has at least one commit."""
        return self.folder.exists(_get_commit_path(1))

    def snapshot(self, version: int | None = None) -> Snapshot:
        """Return the snapshot for ``version``, defaulting to the current version."""
        latest = self._latest_version()
        version = latest if version is None else version
        if not 0 <= version <= latest:
            raise ValueError(
                f"{self.folder.root} has versions 0 to {latest}, not {version}"
            )
        for cached_snapshot in (self._last_seen, self._last_base, Snapshot()):
            if cached_snapshot.version == version:
                return cached_snapshot
        reader = self.spark.read.schema(COMMIT_SCHEMA)
        commit_rows = reader.parquet(
            self.folder.path(_get_commit_path(version))
        ).collect()
        partitions = frozenset(Partition(*row[:-2]) for row in commit_rows) - {
            Partition(None)
        }
        snapshot = Snapshot(version, partitions, commit_rows[0].summary)
        if version == latest:
            self._last_seen = snapshot
        return snapshot

    def read(self, version: int | None = None) -> DataFrame:
        """Read the given or current version. Later commits do not affect the result."""
        return self.read_partitions(self.snapshot(version).partitions)

    def read_partitions(self, partitions: Iterable[Partition]) -> DataFrame:
        """Read the given partitions."""
        return self._scan(self.paths(partitions)).select(self.schema.names)

    def paths(self, partitions: Iterable[Partition]) -> list[str]:
        """Return the data folder paths of the given partitions."""
        return sorted(
            self.folder.path(f"data/{part.folder}")
            for part in partitions
            if part.folder
        )

    def history(self) -> DataFrame:
        """Return each commit's timestamp, operation, changed partitions, row counts and summary."""
        reader = self.spark.read.schema(
            f"{COMMIT_SCHEMA}, committed_at timestamp, version int"
        )
        commits_df = reader.parquet(
            *([self.folder.path("commits")] if self.exists() else [])
        )
        # Subtract each folder's row count from the next version, so unchanged folders net to zero.
        prev_df = commits_df.withColumns(
            {"version": col("version") + 1, "rows": -col("rows")}
        )
        changes_df = (
            commits_df.union(prev_df)
            .groupBy("version", "partition", "folder")
            .agg(F.sum("rows").alias("change"))
            .filter("change <> 0")
            .groupBy("version")
            .agg(
                sort_array(collect_set("partition")).alias("partitions"),
                F.sum(greatest("change", lit(0))).alias("added_records"),
                F.sum(greatest(-col("change"), lit(0))).alias("deleted_records"),
            )
        )
        aggs = (
            first(name).alias(name) for name in ("committed_at", "operation", "summary")
        )
        versions_df = commits_df.groupBy("version").agg(
            *aggs, F.sum("rows").alias("total_records")
        )
        return versions_df.join(changes_df, "version", "left").select(
            "version",
            "committed_at",
            "operation",
            coalesce("partitions", array()).alias("partitions"),
            *(
                zeroifnull(name).alias(name)
                for name in ("added_records", "deleted_records")
            ),
            "total_records",
            "summary",
        )

    def partitions(self) -> DataFrame:
        """Return row, file and byte counts for each non-empty partition of the current version."""
        return (
            self._scan(self.paths(self.snapshot().partitions))
            .groupBy(
                *self._partition_columns(), "_metadata.file_path", "_metadata.file_size"
            )
            .count()
            .groupBy(self._partition_columns())
            .agg(
                F.sum("count").alias("record_count"),
                count("*").alias("file_count"),
                F.sum("file_size").alias("total_bytes"),
            )
        )

    def unused_folders(self, keep_versions: int) -> list[str]:
        """List superseded or uncommitted folders unused by the last ``keep_versions`` versions.

        They are safe to delete while no job is writing. The library never deletes them itself.
        """
        versions = range(self.snapshot().version + 1)[-keep_versions:]
        used = (
            part.folder
            for version in versions
            for part in self.snapshot(version).partitions
        )
        unused = set(self.folder.names("data")) - {
            name.split("/")[0] for name in used if name
        }
        return [self.folder.path(f"data/{name}") for name in sorted(unused)]

    def stage(self, rows: DataFrame) -> list[Partition]:
        """Write ``rows`` without repartitioning. The data is not visible until committed."""
        target = self.folder.path(f"data/write_id={unique_name()}")
        writer = rows.select(self.schema.names).write.option(
            "maxRecordsPerFile", MAX_ROWS_PER_FILE
        )
        with unsorted_writes(rows.sparkSession):
            writer.parquet(target, partitionBy=self.partition_by, compression="zstd")
        folder = substring_index("_metadata.file_path", "/data/", -1)
        folder = substring_index(folder, "/", 1 + len(self._partition_columns()))
        counts = count("*"), count_if(self._flag or lit(False))
        stats = (
            self._scan([target]).groupBy(self._value(), folder).agg(*counts).collect()
        )
        return [
            Partition(value, unquote(uri), *counts) for value, uri, *counts in stats
        ]

    def regroup(self, rows: DataFrame) -> DataFrame:
        """Rebalance by partition for even file sizes, splitting large partitions across tasks."""
        return rows.hint("rebalance", *self._partition_columns())

    def commit(
        self,
        base: Snapshot,
        operation: str,
        partitions: Iterable[Partition] = (),
        **summary: object,
    ) -> Snapshot:
        """Commit ``partitions`` as the version after ``base``, which must be the current one."""
        metadata = {name: str(value) for name, value in summary.items()}
        snapshot = Snapshot(base.version + 1, frozenset(partitions), metadata)
        # An empty version still needs a placeholder row in the commit log.
        entries = [
            (*astuple(p), operation, metadata)
            for p in snapshot.partitions or [Partition(None)]
        ]
        entries_df = create_literal_df(self.spark, entries, COMMIT_SCHEMA)
        for hook in self.before_commit:
            hook()
        try:
            commit_df = entries_df.withColumn(
                "committed_at", current_timestamp()
            ).coalesce(1)
            self.folder.create_folder(
                _get_commit_path(snapshot.version), commit_df.write.parquet
            )
        except FileExistsError as exc:
            message = f"{self.folder.root} has moved on from version {base.version}"
            raise ConcurrentWriteError(message) from exc
        self._last_seen, self._last_base = snapshot, base
        for hook in self.after_commit:
            hook()
        return snapshot

    def append(
        self, rows: DataFrame, values: Iterable[object] | None = None, **summary: object
    ) -> Snapshot:
        """Append rows by rewriting their partitions. Appending them twice creates duplicates.

        Pass the partition ``values``, if known, to avoid an extra scan of ``rows``.
        """
        if values is None:
            values = [
                value for (value,) in rows.select(self._value()).distinct().collect()
            ]
        base = self.snapshot()
        combined_df = self.read_partitions(base.only(values)).union(
            rows.select(self.schema.names)
        )
        staged = self.stage(self.regroup(combined_df))
        return self.commit(base, "append", base.overwritten(staged), **summary)

    def replace(self, rows: DataFrame, **summary: object) -> Snapshot:
        """Replace the whole table."""
        return self.commit(self.snapshot(), "replace", self.stage(rows), **summary)

    def overwrite_partitions(
        self, staged: Iterable[Partition], **summary: object
    ) -> Snapshot:
        """Overwrite the partitions whose values match ``staged``, leaving the rest unchanged."""
        base = self.snapshot()
        return self.commit(base, "overwrite", base.overwritten(staged), **summary)

    def rollback(self, version: int) -> Snapshot:
        """Restore an earlier version with a new metadata-only commit.

        Source files loaded since that version remain marked as processed, so scheduled loads do
        not ingest them again.
        """
        target = self.snapshot(version)
        base = self.snapshot()
        restored = {partition.value: partition for partition in target.partitions}
        for current in base.partitions:
            if current.delivery is not None:
                previous = restored.get(current.value, Partition(current.value))
                source_metadata = {"delivery": current.delivery, "stamp": current.stamp}
                restored[current.value] = replace(previous, **source_metadata)
        summary = {**target.summary, "restored_version": version}
        return self.commit(base, "rollback", restored.values(), **summary)

    def _latest_version(self) -> int:
        """Find the latest version by exponential search, relying on versions being contiguous."""
        latest, step = self._last_seen.version, 1
        while step:
            if self.folder.exists(_get_commit_path(latest + step)):
                latest, step = latest + step, step * 2
            else:
                step //= 2
        return latest

    def _scan(self, folders: list[str]) -> DataFrame:
        if not folders:
            return self.spark.read.schema(self.schema).parquet()
        reader = self.spark.read.schema(
            build_schema(self.schema, write_id=StringType())
        )
        return reader.option("basePath", self.folder.path("data")).parquet(*folders)

    def _partition_columns(self) -> list[str]:
        return [self.partition_by] if self.partition_by else []

    def _value(self) -> Column:
        return (col(self.partition_by) if self.partition_by else lit(None)).cast(
            "string"
        )


def _get_commit_path(version: int) -> str:
    return f"commits/version={version}"
