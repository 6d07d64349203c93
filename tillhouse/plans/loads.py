"""Ingestion plans: dimension loads, bronze loads and versioning, export and the full pipeline."""

from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, get

from tillhouse.jobs import bronze, export, health
from tillhouse.jobs.chain import run_revenue_pipeline
from tillhouse.jobs.dimensions import (
    DIMENSION_FILES,
    load_dimensions,
    preview_load,
    replace_dimensions,
)
from tillhouse.jobs.marts import DAILY_REVENUE
from tillhouse.operators.reconciliation import (
    control_totals,
    feed_totals,
    combine_totals_by_key,
    union_reports,
)
from tillhouse.plans.inputs import FIRST_HOUR, LAST_HOUR, Inputs, open_inputs
from tillhouse.plans.shared_sql import (
    CORRECTED_FEED,
    DIMENSION_FIELDS_CTE,
    ACTIVE_SALE_PREDICATE,
    NET_RUB,
    REVENUE_SIGN,
    SILVER_CTE,
    SOURCE_COLUMNS_SQL,
    TILL_ROWS_CTE,
    day,
    cast_integer,
    to_rub,
)
from tillhouse.plans.workspace import Workspace
from tillhouse.schemas import DIMENSIONS, FEED
from tillhouse.session import run_concurrently
from tillhouse.sources.archive import restore_files
from tillhouse.sources.csv_files import HOUR_FORMAT, earliest_by_hour, list_landing
from tillhouse.sources.literals import create_literal_df
from tillhouse.sources.versioned import Partition, VersionedTable

LOADED_COLUMNS = (*FEED.names, "source_file")
SINGLE_HOUR = datetime(2026, 9, 4, 14)


def dims_full_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite all three dimensions from a new CSV export and return their rows."""
    inputs = open_inputs(spark, data_dir)
    workspace = Workspace(spark)
    replace_dimensions(workspace, **{name: inputs.table(name) for name in DIMENSIONS})
    load_dimensions(workspace, _restore_dimension_landing(inputs, workspace))

    def read_dimension(name: str) -> DataFrame:
        key_col, name_col, *attribute_cols = DIMENSIONS[name].names
        dim_df = workspace.dimensions[name].read()
        return dim_df.select(
            col(key_col).alias("dim_id"), col(name_col).alias("name"), *attribute_cols
        )

    return union_reports(
        "dim_name", {name: read_dimension(name) for name in DIMENSIONS}
    )


_DIMENSION_LINES = f"""
WITH {DIMENSION_FIELDS_CTE}
SELECT 'stores' AS dim_name, {cast_integer("f[1]")} AS dim_id, f[2] AS name, f[3] AS city,
       f[4] AS region, f[5] AS format, {day("f[6]")} AS open_date, line_id
FROM dimension_fields WHERE source_file = 'stores.csv'
UNION ALL BY NAME
SELECT 'categories' AS dim_name, {cast_integer("f[1]")} AS dim_id, f[2] AS name, f[3] AS group_name,
       line_id
FROM dimension_fields WHERE source_file = 'categories.csv'
UNION ALL BY NAME
SELECT 'products' AS dim_name, {cast_integer("f[1]")} AS dim_id, f[2] AS name,
       {cast_integer("f[3]")} AS category_id, {cast_integer("f[4]")} AS base_price_kop, line_id
FROM dimension_fields WHERE source_file = 'products.csv'
"""

DIMS_FULL_LOAD_SQL = f"SELECT * EXCLUDE (line_id) FROM ({_DIMENSION_LINES})"


def dims_reload_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the dimension changes in a new CSV export, with the revenue for each affected ID."""
    inputs = open_inputs(spark, data_dir)
    current_dims = {name: inputs.table(name) for name in DIMENSIONS}
    landing_dir = _restore_dimension_landing(inputs, Workspace(spark))
    return preview_load(
        current_dims, inputs.silver("category_id", "product_id"), landing_dir
    )


def _dimension_impact_sql(name: str) -> str:
    key_col, name_col, *attribute_cols = DIMENSIONS[name].names
    diff_exprs = (
        f"if(o.{c} IS DISTINCT FROM n.{c}, '{c}', NULL)"
        for c in (name_col, *attribute_cols)
    )
    return f"""
SELECT '{name}' AS dim_name, {key_col} AS dim_id,
       CASE WHEN o.{key_col} IS NULL THEN 'added' WHEN n.{key_col} IS NULL THEN 'removed'
            ELSE 'changed' END AS change_type,
       if(change_type = 'changed', concat_ws(',', {", ".join(diff_exprs)}), NULL) AS changed_columns,
       coalesce(lines, 0) AS operations, {to_rub("coalesce(net, 0)")} AS revenue_rub
FROM {name} AS o
FULL JOIN (SELECT *, dim_id AS {key_col}, name AS {name_col} FROM (
    SELECT dim_id, name, {", ".join(attribute_cols)} FROM export WHERE dim_name = '{name}')) AS n
    USING ({key_col})
LEFT JOIN (SELECT {key_col}, count(*) AS lines, sum({REVENUE_SIGN} * price_paid_kop) AS net
           FROM silver WHERE {REVENUE_SIGN} <> 0 GROUP BY {key_col}) USING ({key_col})
WHERE changed_columns IS DISTINCT FROM ''"""


DIMS_RELOAD_IMPACT_SQL = f"""
WITH {SILVER_CTE},
export AS (
    SELECT * FROM ({_DIMENSION_LINES}) WHERE dim_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY dim_name, dim_id ORDER BY line_id) = 1)
{" UNION ALL ".join(map(_dimension_impact_sql, DIMENSIONS))}
"""


def bronze_load_hour(
    spark: SparkSession, data_dir: str, hour: datetime = SINGLE_HOUR
) -> DataFrame:
    """Load one hourly file twice and return the bronze table. The load is idempotent."""
    workspace = Workspace(spark)
    file_name = f"sales_{hour:{HOUR_FORMAT}}.csv"
    archive_df = open_inputs(spark, data_dir).table("till_export_lines")
    lines_df = archive_df.filter(col("source_file") == file_name)
    landing_dir = restore_files(
        lines_df, workspace.path("landing"), expected=[file_name]
    )
    for _ in range(2):
        bronze.load_hour(workspace.bronze, landing_dir, hour)
    return workspace.bronze.read().select(*LOADED_COLUMNS)


BRONZE_LOAD_HOUR_SQL = f"""
WITH {TILL_ROWS_CTE}
SELECT {SOURCE_COLUMNS_SQL}, file_hour, source_file FROM till_rows
WHERE is_last AND source_file = 'sales_2026-09-04T14.csv'
"""


def bronze_backfill(
    spark: SparkSession,
    data_dir: str,
    first: datetime = FIRST_HOUR,
    last: datetime = LAST_HOUR,
) -> DataFrame:
    """Backfill the period, simulating a restart after one day, and return the bronze table."""
    workspace = Workspace(spark)
    landing_dir = _restore_till_landing(open_inputs(spark, data_dir), workspace)
    bronze.backfill(
        workspace.bronze, landing_dir, first, min(first + timedelta(hours=23), last)
    )
    bronze.backfill(workspace.reopened().bronze, landing_dir, first, last)
    return workspace.bronze.read().select(*LOADED_COLUMNS)


BRONZE_BACKFILL_SQL = f"""
WITH {TILL_ROWS_CTE}
SELECT {SOURCE_COLUMNS_SQL}, file_hour, source_file FROM till_rows
WHERE is_last AND file_hour BETWEEN '2026-09-04 00:00:00' AND '2026-09-06 23:00:00'
"""


def bronze_reload_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly bronze control totals before and after reloading redelivered files."""
    workspace = Workspace(spark)
    landing_dir = _restore_till_landing(open_inputs(spark, data_dir), workspace)
    first_deliveries = earliest_by_hour(list_landing(spark, landing_dir))
    bronze.load_files(workspace.bronze, list(first_deliveries.values()))
    before_df = control_totals(workspace.bronze.read(), "file_hour", "before")
    reloaded_hours = set(bronze.reload_redelivered(workspace.bronze, landing_dir))
    after_df = control_totals(workspace.bronze.read(), "file_hour", "after")
    totals_df = combine_totals_by_key("file_hour", before_df, after_df)

    files_df = create_literal_df(
        spark,
        [
            (file.name, hour, hour in reloaded_hours)
            for hour, file in first_deliveries.items()
        ],
        "source_file string, file_hour timestamp_ntz, reloaded boolean",
    )
    metric_cols = ("rows_before", "rows_after", "paid_kop_after")
    return (
        files_df.join(totals_df, "file_hour", "left")
        .select(*files_df.columns, *metric_cols)
        .fillna(0)
    )


BRONZE_RELOAD_FILES_SQL = f"""
WITH {TILL_ROWS_CTE}
SELECT source_file, till_files.file_hour, first_delivery < last_delivery AS reloaded,
       count(*) FILTER (is_first) AS rows_before, count(*) FILTER (is_last) AS rows_after,
       CAST(coalesce(sum(price_paid_kop) FILTER (is_last), 0) AS BIGINT) AS paid_kop_after
FROM till_files LEFT JOIN till_rows USING (source_file) GROUP BY 1, 2, 3
"""


def bronze_commit_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bronze commit history after loading each hour and reloading corrected hours."""
    table = Workspace(spark).bronze
    feed_partitions, corrected_partitions = _stage_feeds(
        open_inputs(spark, data_dir), table
    )
    for partition in feed_partitions + corrected_partitions:
        table.overwrite_partitions([partition])
    return table.history().select(
        col("version").alias("commit_no"),
        get("partitions", 0).cast("timestamp_ntz").alias("file_hour"),
        "operation",
        "added_records",
        "deleted_records",
        "total_records",
    )


BRONZE_COMMIT_HISTORY_SQL = """
WITH loads AS (
    SELECT 1 AS pass, file_hour, count(*) AS added_records FROM till_operations GROUP BY file_hour
    UNION ALL SELECT 2, file_hour, count(*) FROM till_corrections GROUP BY file_hour),
commits AS (
    SELECT CAST(row_number() OVER (ORDER BY pass, file_hour) AS INTEGER) AS commit_no, file_hour,
           'overwrite' AS operation, added_records,
           lag(added_records, 1, 0) OVER (PARTITION BY file_hour ORDER BY pass) AS deleted_records
    FROM loads)
SELECT *, CAST(sum(added_records - deleted_records) OVER (ORDER BY commit_no) AS BIGINT)
           AS total_records
FROM commits
"""


def bronze_time_travel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly totals for three bronze versions: first hour, all hours, and corrected."""
    table = Workspace(spark).bronze
    feed_partitions, corrected_partitions = _stage_feeds(
        open_inputs(spark, data_dir), table
    )
    commits = [
        table.overwrite_partitions(batch)
        for batch in (feed_partitions[:1], feed_partitions[1:], corrected_partitions)
    ]
    snapshots = {commit.version: table.read(commit.version) for commit in commits}
    totals_df = feed_totals(
        union_reports("version_no", snapshots), "version_no", "file_hour"
    )
    return totals_df.select(
        "version_no", "file_hour", "row_count", "unique_events", "paid_kop"
    )


BRONZE_TIME_TRAVEL_SQL = f"""
SELECT version_no, file_hour, count(*) AS row_count, count(DISTINCT event_id) AS unique_events,
       CAST(sum(price_paid_kop) AS BIGINT) AS paid_kop
FROM (
    SELECT 1 AS version_no, * FROM till_operations
    WHERE file_hour = (SELECT min(file_hour) FROM till_operations)
    UNION ALL SELECT 2, * FROM till_operations
    UNION ALL SELECT 3, * FROM {CORRECTED_FEED})
GROUP BY version_no, file_hour
"""


def bronze_rollback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly bronze control totals before and after rolling back an unwanted reload."""
    table = Workspace(spark).bronze
    feed_partitions, corrected_partitions = _stage_feeds(
        open_inputs(spark, data_dir), table
    )
    baseline_commit = table.overwrite_partitions(feed_partitions)
    table.overwrite_partitions(corrected_partitions)
    before_df = control_totals(table.read(), "file_hour", "before")
    table.rollback(baseline_commit.version)
    return combine_totals_by_key(
        "file_hour", before_df, control_totals(table.read(), "file_hour", "after")
    )


BRONZE_ROLLBACK_SQL = f"""
SELECT file_hour, count(*) FILTER (NOT restored) AS rows_before,
       CAST(sum(if(restored, 0, price_paid_kop)) AS BIGINT) AS paid_kop_before,
       count(*) FILTER (restored) AS rows_after,
       CAST(sum(if(restored, price_paid_kop, 0)) AS BIGINT) AS paid_kop_after
FROM (SELECT false AS restored, * FROM {CORRECTED_FEED} UNION ALL SELECT true, * FROM till_operations)
GROUP BY file_hour
"""


def daily_feed_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the feed to daily CSV directories and compute control totals from those files."""
    workspace = Workspace(spark)
    landing_dir = _restore_till_landing(open_inputs(spark, data_dir), workspace)
    export_dir = workspace.path("export")
    export.export_days(spark, landing_dir, export_dir)
    return feed_totals(export.read_export(spark, export_dir), "file_date")


DAILY_FEED_EXPORT_SQL = f"""
WITH {TILL_ROWS_CTE}
SELECT CAST(file_hour AS DATE) AS file_date, count(*) AS row_count,
       count(DISTINCT event_id) AS unique_events, count(*) - count(customer_id) AS no_customer,
       CAST(sum(price_paid_kop) AS BIGINT) AS paid_kop,
       min(event_ts) AS first_ts, max(event_ts) AS last_ts
FROM till_rows WHERE is_last GROUP BY file_date
"""


def run_journal_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the run log after two health checks. Appends are not idempotent, so it has two rows."""
    raw_df = open_inputs(spark, data_dir).raw
    workspace = Workspace(spark)
    workspace.drop_table(health.RUN_LOG_TABLE)
    for _ in range(2):
        health.record_run(workspace, raw_df)
    return health.read_run_log(workspace).select("run_no", "rows_counted")


RUN_JOURNAL_APPEND_SQL = """
SELECT unnest([1, 2]) AS run_no, count(*) AS rows_counted FROM till_operations
"""


def rows_per_partition(
    spark: SparkSession, data_dir: str, partitions: int = 8
) -> DataFrame:
    """Count the feed rows actually processed by each partition and worker."""
    return health.rows_per_worker(open_inputs(spark, data_dir).raw, partitions)


def files_to_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline from the CSV files and return the published daily revenue mart."""
    inputs = open_inputs(spark, data_dir)
    workspace = Workspace(spark)
    landing_dirs = _restore_dimension_landing(inputs, workspace), _restore_till_landing(
        inputs, workspace
    )
    run_revenue_pipeline(workspace, *landing_dirs)
    return workspace.reporting.read(DAILY_REVENUE)


FILES_TO_DAILY_REVENUE_SQL = f"""
WITH {TILL_ROWS_CTE}, {DIMENSION_FIELDS_CTE},
exported_stores AS (
    SELECT {cast_integer("f[1]")} AS store_id, f[4] AS region
    FROM dimension_fields WHERE source_file = 'stores.csv'
    QUALIFY row_number() OVER (PARTITION BY store_id ORDER BY line_id) = 1),
kept AS (
    SELECT * FROM till_rows JOIN exported_stores USING (store_id)
    WHERE is_last AND event_id IS NOT NULL AND event_ts IS NOT NULL
      AND operation_type IS NOT NULL AND product_id IS NOT NULL AND price_paid_kop >= 0
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY file_hour, line_id) = 1),
flagged AS (
    SELECT *, EXISTS (SELECT 1 FROM kept AS c
                      WHERE c.operation_type = 'CANCEL' AND c.ref_event_id = o.event_id)
               AS is_cancelled
    FROM kept AS o WHERE operation_type <> 'CANCEL')
SELECT CAST(event_ts AS DATE) AS event_date, region, {NET_RUB} AS revenue_rub,
       count(DISTINCT receipt_id) FILTER ({ACTIVE_SALE_PREDICATE}) AS receipts
FROM flagged GROUP BY event_date, region
"""


def _stage_feeds(inputs: Inputs, table: VersionedTable) -> list[list[Partition]]:
    """Write the hourly partitions of the feed and its corrections without committing them."""
    feeds = inputs.raw, inputs.table("till_corrections")
    return run_concurrently(
        table.spark, *(partial(bronze.stage_feed, table, feed_df) for feed_df in feeds)
    )


def _restore_till_landing(inputs: Inputs, workspace: Workspace) -> str:
    return restore_files(inputs.table("till_export_lines"), workspace.path("landing"))


def _restore_dimension_landing(inputs: Inputs, workspace: Workspace) -> str:
    lines_df = inputs.table("dim_export_lines")
    return restore_files(
        lines_df, workspace.path("dimension_landing"), DIMENSION_FILES.values()
    )
