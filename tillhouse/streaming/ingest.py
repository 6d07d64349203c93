"""Streaming ingestion of hourly CSV files into the bronze table."""

from collections.abc import Mapping
from posixpath import basename

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, lit

from tillhouse.jobs.bronze import get_loaded_hours, replace_hours, with_load_time
from tillhouse.lakehouse import Lakehouse
from tillhouse.sources.csv_files import (
    LandedFile,
    parse_landed_file,
    latest_by_hour,
    parse_till_lines,
)


class BronzeIngest:
    """Overwrites each hourly partition with its latest delivery from a stream of till lines.

    A header-only file empties the partition, and stale deliveries are ignored. If a large file's
    parts span multiple micro-batches, each part replaces only its own rows.
    """

    def __init__(self, lakehouse: Lakehouse):
        self._bronze = lakehouse.bronze

    def __call__(self, lines_df: DataFrame, label: str) -> None:
        """Process a micro-batch."""
        loaded_deliveries = {
            hour: p.delivery for hour, p in get_loaded_hours(self._bronze).items()
        }
        # Safe to collect: the stream limits the number of files per micro-batch.
        incoming = {
            path: parse_landed_file(path)
            for (path,) in lines_df.select("path").distinct().collect()
        }
        files = {
            file
            for hour, file in latest_by_hour(incoming.values()).items()
            if file.delivery >= loaded_deliveries.get(hour, file.delivery)
        }
        if not files:
            return
        parts = {path: file for path, file in incoming.items() if file in files}
        df = with_load_time(parse_till_lines(lines_df.filter(col("path").isin(*parts))))
        same_delivery_parts = {
            path: f
            for path, f in parts.items()
            if f.delivery == loaded_deliveries.get(f.hour)
        }
        if same_delivery_parts:
            df = df.unionByName(self._other_parts(same_delivery_parts))
        replace_hours(self._bronze, df, files, batch=label)

    def _other_parts(self, parts: Mapping[str, LandedFile]) -> DataFrame:
        """Return the stored rows from the same source files, excluding rows from ``parts``."""
        partitions = self._bronze.snapshot().only(file.hour for file in parts.values())
        part_key = concat("source_file", lit("/"), "line_position.part")
        is_replaced = part_key.isin(
            [f"{file.name}/{basename(path)}" for path, file in parts.items()]
        )
        return self._bronze.read_partitions(partitions).filter(~is_replaced)
