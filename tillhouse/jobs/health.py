"""Health check verifying that the cluster, storage, catalog and database work together."""

import platform
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, current_timestamp, lit, spark_partition_id
from pyspark.sql.types import LongType, TimestampType

from tillhouse.lakehouse import Lakehouse
from tillhouse.operators.exploration import with_udf_column
from tillhouse.operators.ranking import with_row_number
from tillhouse.schemas import build_schema

RUN_LOG_TABLE = "run_journal"
RUN_LOG_SCHEMA = build_schema(run_at=TimestampType(), rows_counted=LongType())
WORKERS_TABLE = "health_workers"


def record_run(house: Lakehouse, feed: DataFrame) -> None:
    """Append the feed's row count to the run log, which is a plain catalog table."""
    house.namespace.create_table(RUN_LOG_TABLE, RUN_LOG_SCHEMA)
    entry_df = feed.agg(current_timestamp(), count("*"))
    entry_df.write.insertInto(house.namespace.full_name(RUN_LOG_TABLE))


def read_run_log(house: Lakehouse) -> DataFrame:
    """Return the logged runs, numbered chronologically in ``run_no``."""
    return with_row_number(
        house.spark.table(house.namespace.full_name(RUN_LOG_TABLE)), "run_no", "run_at"
    )


def rows_per_task(feed: DataFrame) -> DataFrame:
    """How a scan's rows fall to its tasks, to tune ``spark.sql.files.maxPartitionBytes`` by."""
    return feed.groupBy(spark_partition_id().alias("task")).agg(
        count("*").alias("row_count")
    )


def rows_per_worker(feed: DataFrame, num_partitions: int) -> DataFrame:
    """Repartition the feed and count each partition's rows on the worker that processes it.

    Returns ``partition_no``, ``row_count``, the hostname as ``worker``, and the per-worker and
    overall totals. No feed columns are read.
    """

    def count_partition_rows(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if row_count := sum(batch.num_rows for batch in batches):
            partition_id = pa.array([TaskContext.get().partitionId()], pa.int32())
            columns = {
                "partition_no": partition_id,
                "row_count": [row_count],
                "worker": [platform.node()],
            }
            yield pa.record_batch(columns)

    repartitioned_df = feed.select(lit(True).alias("row")).repartition(num_partitions)
    counts_df = repartitioned_df.mapInArrow(
        count_partition_rows, "partition_no int, row_count bigint, worker string"
    )
    return counts_df.withColumns(
        {
            "worker_rows": F.sum("row_count").over(Window.partitionBy("worker")),
            "total_rows": F.sum("row_count").over(Window.partitionBy()),
        }
    )


def publish_worker_stats(house: Lakehouse, feed: DataFrame) -> DataFrame:
    """Publish scan skew statistics grouped by worker Python version, and read them back."""
    tasks_df = with_udf_column(
        rows_per_task(feed),
        "python",
        lambda task: platform.python_version(),
        "string",
        "task",
    )
    stats_df = tasks_df.groupBy("python").agg(
        count("*").alias("tasks"),
        F.min("row_count").alias("fewest_rows"),
        F.max("row_count").alias("most_rows"),
    )
    house.reporting.replace(WORKERS_TABLE, stats_df)
    return house.reporting.read(WORKERS_TABLE)
