"""Ingest hourly till files into the bronze table.

Rows are stored as received, including duplicates and invalid rows. Loads are idempotent because
they overwrite whole hourly partitions. The commit that writes a partition also marks its hour as
loaded and records the source file, even if that file had no data rows.
"""

import logging
from collections.abc import Iterable, Sequence
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    count,
    current_timestamp,
    lit,
    spark_partition_id,
    zeroifnull,
)

from tillhouse.operators.quality import with_price_assertion
from tillhouse.schemas import LINE_POSITION
from tillhouse.session import bounded_tasks
from tillhouse.sources.csv_files import (
    FIRST_DELIVERY,
    HOUR_FORMAT,
    LandedFile,
    latest_by_hour,
    list_landing,
    read_till_files,
    till_file_name,
)
from tillhouse.sources.storage import Folder
from tillhouse.sources.versioned import Partition, Snapshot, VersionedTable

log = logging.getLogger(__name__)

HOURS_PER_COMMIT = 24

# Below this average row count per file, consolidating small files is worth a shuffle.
MIN_ROWS_PER_FILE = 25_000


def load_hour(
    bronze: VersionedTable, landing: str, hour: datetime, strict: bool = False
) -> int:
    """Load the latest delivery of one hour's file and return the partition's new row count."""
    file = latest_by_hour(list_landing(bronze.spark, landing)).get(hour)
    if file is None:
        raise FileNotFoundError(f"{landing} has no till file for {hour:{HOUR_FORMAT}}")
    snapshot = load_files(bronze, [file], strict)
    return sum(partition.rows for partition in snapshot.only([hour]))


def backfill(
    bronze: VersionedTable,
    landing: str,
    start_hour: datetime = datetime.min,
    end_hour: datetime = datetime.max,
    hours_per_commit: int = HOURS_PER_COMMIT,
) -> list[datetime]:
    """Load the missing hours from ``start_hour`` to ``end_hour`` inclusive, and return them.

    Each batch of hours uses one Spark job and one commit, so an interruption loses only the
    current batch. Hours without a file remain pending for a later run. Hours already loaded are
    skipped, even if their files have since been redelivered.
    """
    loaded_hours = get_loaded_hours(bronze)
    files = _latest_files(bronze, landing)
    pending = [
        file
        for file in files
        if start_hour <= file.hour <= end_hour and file.hour not in loaded_hours
    ]
    for offset in range(0, len(pending), hours_per_commit):
        load_files(bronze, pending[offset : offset + hours_per_commit])
    return [file.hour for file in pending]


def reload_redelivered(bronze: VersionedTable, landing: str) -> list[datetime]:
    """Reload hours with redelivered files in one commit, and return those hours.

    A file counts as redelivered if it is a later delivery, or if its size or modification time
    shows it was overwritten in place. Files that were loaded and then rolled back are skipped.
    """
    loaded_hours = get_loaded_hours(bronze)

    def is_redelivered(file: LandedFile) -> bool:
        partition = loaded_hours[file.hour]
        if file.delivery != partition.delivery:
            return file.delivery > partition.delivery
        return partition.stamp not in (None, make_source_partition(bronze, file).stamp)

    files = _latest_files(bronze, landing)
    redelivered = [
        file for file in files if file.hour in loaded_hours and is_redelivered(file)
    ]
    if redelivered:
        load_files(bronze, redelivered)
    return [file.hour for file in redelivered]


def get_loaded_hours(bronze: VersionedTable) -> dict[datetime, Partition]:
    """Map loaded hours to partitions, treating those with no source file as a first delivery."""
    return {
        datetime.fromisoformat(partition.value): (
            replace(partition, delivery=FIRST_DELIVERY)
            if partition.delivery is None
            else partition
        )
        for partition in bronze.snapshot().partitions
    }


def make_source_partition(bronze: VersionedTable, file: LandedFile) -> Partition:
    """Build an empty partition for the file's hour, tagged with the file's current metadata."""
    fingerprint = Folder(bronze.spark, file.path).stamp()
    return Partition(str(file.hour), delivery=file.delivery, stamp=fingerprint)


def replace_hours(
    bronze: VersionedTable,
    df: DataFrame,
    files: Iterable[LandedFile],
    **summary: object,
) -> Snapshot:
    """Overwrite the files' hourly partitions in one commit. An empty file clears its partition."""
    # Capture file metadata before reading, so a file modified during the load is reloaded later.
    partitions = {
        source.value: source
        for source in (make_source_partition(bronze, file) for file in files)
    }
    for staged in bronze.stage(df):
        partitions[staged.value] = replace(
            partitions[staged.value], folder=staged.folder, rows=staged.rows
        )
    return bronze.overwrite_partitions(partitions.values(), **summary)


def load_files(
    bronze: VersionedTable, files: Sequence[LandedFile], strict: bool = False
) -> Snapshot:
    """Load the files and overwrite their hourly partitions in one commit, without a shuffle.

    With ``strict``, a negative price fails the load and leaves the table unchanged.
    """
    df = with_load_time(read_till_files(bronze.spark, files))
    snapshot = replace_hours(bronze, with_price_assertion(df) if strict else df, files)
    row_count = sum(
        partition.rows for partition in snapshot.only(file.hour for file in files)
    )
    log.info(
        "bronze version %d: %d rows from %d files",
        snapshot.version,
        row_count,
        len(files),
    )
    return snapshot


def stage_feed(bronze: VersionedTable, feed: DataFrame) -> list[Partition]:
    """Stage an already typed feed and return the uncommitted partitions, sorted by hour."""
    lineage_columns = {
        "source_file": till_file_name("file_hour"),
        "line_position": lit(None).cast(LINE_POSITION),
    }
    with bounded_tasks(feed.sparkSession):
        clustered_df = feed if _is_clustered_by_hour(feed) else bronze.regroup(feed)
        staged = bronze.stage(with_load_time(clustered_df.withColumns(lineage_columns)))
    return sorted(staged, key=lambda partition: partition.value)


def load_feed(bronze: VersionedTable, feed: DataFrame) -> Snapshot:
    """Overwrite every hourly partition present in an already typed feed, in one commit."""
    return bronze.overwrite_partitions(stage_feed(bronze, feed))


def with_load_time(df: DataFrame) -> DataFrame:
    """Add a ``loaded_at`` column with the current timestamp."""
    return df.withColumn("loaded_at", current_timestamp())


def _latest_files(bronze: VersionedTable, landing: str) -> list[LandedFile]:
    """Return the latest delivery of each hour's file, sorted by hour."""
    latest = latest_by_hour(list_landing(bronze.spark, landing))
    return [latest[hour] for hour in sorted(latest)]


def _is_clustered_by_hour(feed: DataFrame) -> bool:
    """Check whether the current partitioning gives enough parallelism without many small files.

    The check scans one column and saves an already ordered feed from shuffling all its columns.
    """
    task_hours_df = feed.select(spark_partition_id().alias("task"), "file_hour")
    rows_per_file_df = task_hours_df.groupBy("task", "file_hour").count()
    count_exprs = (
        count("*"),
        approx_count_distinct("task"),
        approx_count_distinct("file_hour"),
    )
    file_count, task_count, hour_count, row_count = rows_per_file_df.agg(
        *count_exprs, zeroifnull(F.sum("count"))
    ).first()
    parallelism = feed.sparkSession.sparkContext.defaultParallelism
    return 2 * task_count >= parallelism and file_count <= max(
        2 * (task_count + hour_count), row_count // MIN_ROWS_PER_FILE
    )
