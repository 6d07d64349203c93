"""Restore source CSV files from the archive table, which stores one row per line."""

from collections.abc import Iterable

from pyspark.sql import DataFrame

from tillhouse.sources.csv_files import list_landing
from tillhouse.sources.storage import Folder


def restore_files(
    lines_df: DataFrame, landing_dir: str, expected: Iterable[str] = ()
) -> str:
    """Write archived lines to a new landing folder, preserving their content and order.

    Lines are range-partitioned across tasks, so a very large file is split into several part files.
    Any ``expected`` file with no archived lines is restored as an empty file.
    """
    partition_cols = [
        name for name in ("delivery", "source_file") if name in lines_df.columns
    ]
    sorted_df = lines_df.repartitionByRange(
        *partition_cols, "line_id"
    ).sortWithinPartitions(*partition_cols, "line_id")
    sorted_df.select(*partition_cols, "line_text").write.partitionBy(
        *partition_cols
    ).text(landing_dir)

    missing_files = set(expected)
    if missing_files:
        missing_files -= {
            file.name for file in list_landing(lines_df.sparkSession, landing_dir)
        }
    for name in missing_files:
        Folder(lines_df.sparkSession, landing_dir).create_text(name, "")
    return landing_dir
