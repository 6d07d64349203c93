"""Silver table build and maintenance plans: reruns, incremental merges, restarts and corrections."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from tillhouse.functions.clock import timestamp_ntz_lit
from tillhouse.jobs import bronze, silver, upkeep
from tillhouse.jobs.acceptance import run_acceptance_checks
from tillhouse.jobs.dimensions import replace_dimensions
from tillhouse.jobs.read_audit import audit_reads
from tillhouse.operators.cleaning import apply_corrections, get_corrected_ids
from tillhouse.operators.joins import build_id_bitmaps, filter_by_id_bitmaps
from tillhouse.operators.quality import acceptance_checks
from tillhouse.operators.reconciliation import (
    control_totals,
    combine_totals_by_key,
    diff_silver,
    union_reports,
)
from tillhouse.plans.inputs import LAST_DAY, Inputs, open_inputs
from tillhouse.plans.shared_sql import (
    FEED_BEFORE_LAST_DAY,
    CORRECTED_FEED,
    SILVER_CTE,
    SOURCE_COLUMNS_SQL,
    build_cleaning_ctes,
)
from tillhouse.plans.workspace import Workspace
from tillhouse.session import bounded_tasks, cached, checkpoint


def silver_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the full feed into silver twice, run acceptance checks and return the table."""
    inputs = open_inputs(spark, data_dir)
    table = Workspace(spark).silver
    for _ in range(2):
        silver.merge(table, inputs.raw, inputs.stores)
    run_acceptance_checks(table.read())
    return table.read()


SILVER_BUILD_SQL = f"WITH {SILVER_CTE} SELECT * FROM silver"


def silver_incremental_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the feed in daily batches, replay the last batch and return metrics for each merge."""
    inputs = open_inputs(spark, data_dir)
    workspace = Workspace(spark)
    daily_batches = inputs.days_of_files()
    for day, batch_df in daily_batches + daily_batches[-1:]:
        silver.merge_increment(workspace, batch_df, inputs.stores, through_date=day)
    metric_names = ("inserted", "flagged", "total_rows", "total_cancelled")
    return workspace.silver.history().select(
        col("version").alias("run_no"),
        col("summary")["through_date"].cast("date").alias("through_date"),
        *(col("summary")[name].cast("bigint").alias(name) for name in metric_names),
    )


SILVER_INCREMENTAL_MERGE_SQL = f"""
WITH {SILVER_CTE},
days AS (SELECT DISTINCT CAST(file_hour AS DATE) AS through_date FROM till_operations),
stored AS (
    SELECT CAST(o.file_hour AS DATE) AS inserted_on,
           (SELECT min(CAST(greatest(c.file_hour, o.file_hour) AS DATE)) FROM clean AS c
            WHERE c.operation_type = 'CANCEL' AND c.ref_event_id = o.event_id) AS flagged_on
    FROM clean AS o WHERE operation_type <> 'CANCEL'),
runs AS (
    SELECT through_date, false AS again,
           (SELECT count(*) FROM stored WHERE inserted_on = through_date) AS inserted,
           (SELECT count(*) FROM stored WHERE flagged_on = through_date) AS flagged
    FROM days
    UNION ALL SELECT max(through_date), true, 0, 0 FROM days HAVING count(*) > 0)
SELECT CAST(row_number() OVER so_far AS INTEGER) AS run_no, through_date, inserted, flagged,
       CAST(sum(inserted) OVER so_far AS BIGINT) AS total_rows,
       CAST(sum(flagged) OVER so_far AS BIGINT) AS total_cancelled
FROM runs WINDOW so_far AS (ORDER BY through_date, again)
"""


def silver_restart_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily counts before and after restarting a merge interrupted after its inserts."""
    inputs = open_inputs(spark, data_dir)
    workspace = Workspace(spark)

    def get_daily_counts(suffix: str) -> DataFrame:
        row_count = count("*").alias(f"rows_{suffix}")
        cancelled_count = count_if("is_cancelled").alias(f"cancelled_{suffix}")
        return (
            workspace.silver.read()
            .groupBy("event_date")
            .agg(row_count, cancelled_count)
        )

    silver.merge(workspace.silver, inputs.before(LAST_DAY).raw, inputs.stores)
    silver.merge(workspace.silver, inputs.raw, inputs.stores, apply_cancels=False)
    before_restart_df = get_daily_counts("at_stop")
    silver.merge(workspace.reopened().silver, inputs.raw, inputs.stores)
    return combine_totals_by_key(
        "event_date", before_restart_df, get_daily_counts("final")
    )


SILVER_RESTART_REPAIR_SQL = f"""
WITH {SILVER_CTE}, {build_cleaning_ctes(FEED_BEFORE_LAST_DAY, "early_")}
SELECT event_date, count(*) AS rows_at_stop,
       count(*) FILTER (event_id IN (SELECT event_id FROM early_silver WHERE is_cancelled))
           AS cancelled_at_stop,
       count(*) AS rows_final, count(*) FILTER (is_cancelled) AS cancelled_final
FROM silver GROUP BY event_date
"""


def silver_merge_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return silver after merging the original feed and then the corrected one (first write wins)."""
    inputs = open_inputs(spark, data_dir)
    table = Workspace(spark).silver
    silver.merge(table, inputs.raw, inputs.stores)
    silver.merge(table, _corrected_feed(inputs), inputs.stores)
    return table.read()


SILVER_MERGE_CORRECTIONS_SQL = f"""
WITH {SILVER_CTE}, {build_cleaning_ctes(CORRECTED_FEED, "new_")},
stored AS (
    SELECT * FROM silver
    UNION ALL SELECT * FROM new_silver WHERE event_id NOT IN (SELECT event_id FROM silver))
SELECT {SOURCE_COLUMNS_SQL},
       is_cancelled OR EXISTS (SELECT 1 FROM new_clean AS c
                               WHERE c.operation_type = 'CANCEL' AND c.ref_event_id = s.event_id)
           AS is_cancelled,
       event_date
FROM stored AS s
"""


def silver_rebuild_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the operations added, removed or changed by a rebuild from the corrected feed."""
    inputs = open_inputs(spark, data_dir)
    table = Workspace(spark).silver
    old_commit = silver.rebuild(table, inputs.raw, inputs.stores)
    new_commit = silver.rebuild(table, _corrected_feed(inputs), inputs.stores)
    id_bitmaps_df = build_id_bitmaps(
        get_corrected_ids(inputs.raw, inputs.table("till_corrections"))
    )
    # Materialize the cache so Spark knows the bitmaps' size and can avoid shuffling silver if they are small.
    with bounded_tasks(spark, rows=max(old_commit.rows, new_commit.rows)), cached(
        id_bitmaps_df
    ):
        id_bitmaps_df.count()
        snapshots = (
            filter_by_id_bitmaps(table.read(commit.version), id_bitmaps_df)
            for commit in (old_commit, new_commit)
        )
        return checkpoint(diff_silver(*snapshots))


SILVER_REBUILD_CHANGES_SQL = f"""
WITH {SILVER_CTE}, {build_cleaning_ctes(CORRECTED_FEED, "new_")}
SELECT event_id,
       CASE WHEN o.event_id IS NULL THEN 'added'
            WHEN n.event_id IS NULL THEN 'removed' ELSE 'changed' END AS change_type,
       o.price_paid_kop AS old_paid_kop, n.price_paid_kop AS new_paid_kop,
       o.is_cancelled AS old_cancelled, n.is_cancelled AS new_cancelled
FROM (FROM silver EXCEPT FROM new_silver) AS o
FULL JOIN (FROM new_silver EXCEPT FROM silver) AS n USING (event_id)
"""


def silver_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the results of the four acceptance checks for the bronze and silver layers."""
    inputs = open_inputs(spark, data_dir)
    layers = {
        "bronze": inputs.raw.withColumn("is_cancelled", lit(False)),
        "silver": inputs.silver("product_id"),
    }
    return union_reports(
        "layer", {name: acceptance_checks(df) for name, df in layers.items()}
    )


_CHECK_COUNTS = """count(*) AS row_count, count(DISTINCT event_id) AS unique_events,
           count(*) FILTER (operation_type = 'CANCEL') AS cancel_rows,
           count(*) FILTER (is_cancelled) AS cancelled_sales,
           count(*) FILTER (price_paid_kop < 0 OR product_id IS NULL) AS broken_rows"""

SILVER_CHECK_SQL = f"""
WITH {SILVER_CTE},
counts AS (
    SELECT 'silver' AS layer, {_CHECK_COUNTS} FROM silver
    UNION ALL
    SELECT 'bronze', {_CHECK_COUNTS} FROM (SELECT *, false AS is_cancelled FROM till_operations))
SELECT *, row_count = unique_events AS no_duplicates, cancel_rows = 0 AS no_cancel_rows,
       cancelled_sales > 0 AS cancels_applied, broken_rows = 0 AS no_broken_rows
FROM counts
"""


def silver_partition_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count, file count and size in bytes of each daily silver partition."""
    inputs = open_inputs(spark, data_dir)
    table = Workspace(spark).silver
    silver.merge(table, inputs.raw, inputs.stores)
    return table.partitions()


def silver_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run daily merges and return per-day file counts and totals before and after compaction."""
    inputs = open_inputs(spark, data_dir)
    workspace = Workspace(spark)

    def get_partition_stats(suffix: str) -> list[DataFrame]:
        file_count = col("file_count").alias(f"files_{suffix}")
        totals_df = control_totals(workspace.silver.read(), "event_date", suffix)
        return [
            totals_df,
            workspace.silver.partitions().select("event_date", file_count),
        ]

    for _, batch_df in inputs.days_of_files():
        silver.merge_increment(workspace, batch_df, inputs.stores)
    stats_before = get_partition_stats("before")
    upkeep.compact(workspace.silver)
    return combine_totals_by_key(
        "event_date", *stats_before, *get_partition_stats("after")
    )


def load_under_concurrent_reads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each bronze and silver version reads consistently during loads and merges."""
    inputs = open_inputs(spark, data_dir)
    workspace = Workspace(spark)

    def merge_into_silver() -> None:
        silver.merge(workspace.silver, workspace.bronze.read(), inputs.stores)

    writes = []
    for feed_df in (inputs.raw, inputs.table("till_corrections")):
        writes += [
            ("bronze", partial(bronze.load_feed, workspace.bronze, feed_df)),
            ("silver", merge_into_silver),
        ]
    return audit_reads(workspace, writes)


_VERSION_TOTALS = """count(*) AS row_count,
       CAST(coalesce(sum(price_paid_kop), 0) AS BIGINT) AS paid_kop, true AS consistent"""

LOAD_UNDER_CONCURRENT_READS_SQL = f"""
SELECT *, CAST(version_no = 1 AS BIGINT) AS reads_mid_write FROM (
    SELECT 'bronze' AS table_name, 1 AS version_no, {_VERSION_TOTALS} FROM till_operations
    UNION ALL SELECT 'bronze', 2, {_VERSION_TOTALS} FROM {CORRECTED_FEED}
    UNION ALL SELECT 'silver', 1, {_VERSION_TOTALS} FROM ({SILVER_BUILD_SQL})
    UNION ALL SELECT 'silver', 2, {_VERSION_TOTALS} FROM ({SILVER_MERGE_CORRECTIONS_SQL}))
"""


def catalog_layer_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bronze and silver catalog table totals after two loads, a reload and a rollback."""
    inputs = open_inputs(spark, data_dir)
    workspace = Workspace.in_namespace(spark, "retail")
    replace_dimensions(workspace, stores=inputs.stores)
    workspace.register_tables()

    def read_table(table_name: str) -> DataFrame:
        return spark.table(workspace.namespace.full_name(table_name))

    def get_partition_totals(
        table_name: str, partition_col: str, is_cancelled: Column
    ) -> DataFrame:
        partition_start = (
            col(partition_col).cast("timestamp_ntz").alias("partition_start")
        )
        return (
            read_table(table_name)
            .groupBy(lit(table_name).alias("table_name"), partition_start)
            .agg(
                count("*").alias("row_count"),
                F.sum("price_paid_kop").alias("paid_kop"),
                count_if(is_cancelled).alias("cancelled_rows"),
            )
        )

    def snapshot_totals() -> DataFrame:
        bronze_totals_df = get_partition_totals("sales_bronze", "file_hour", lit(False))
        return checkpoint(
            bronze_totals_df.union(
                get_partition_totals("sales_silver", "event_date", col("is_cancelled"))
            )
        )

    is_before_last_day = col("file_hour") < timestamp_ntz_lit(LAST_DAY)
    stage_totals = []
    feeds = (
        inputs.raw.filter(is_before_last_day),
        inputs.raw.filter(~is_before_last_day),
        inputs.table("till_corrections"),
    )
    for feed_df in feeds:
        last_commit = bronze.load_feed(workspace.bronze, feed_df)
        silver.merge(workspace.silver, read_table("sales_bronze"), read_table("stores"))
        stage_totals.append(snapshot_totals())
    workspace.bronze.rollback(last_commit.version - 1)
    return union_reports(
        "stage_no", dict(enumerate([*stage_totals, snapshot_totals()], 1))
    )


def _layer_totals_sql(stage: int, bronze_relation: str, silver_sql: str) -> str:
    totals_sql = (
        "count(*) AS row_count, CAST(sum(price_paid_kop) AS BIGINT) AS paid_kop"
    )
    return f"""
SELECT {stage} AS stage_no, 'sales_bronze' AS table_name, file_hour AS partition_start, {totals_sql},
       CAST(0 AS BIGINT) AS cancelled_rows FROM {bronze_relation} GROUP BY file_hour
UNION ALL SELECT {stage}, 'sales_silver', CAST(event_date AS TIMESTAMP), {totals_sql},
       count(*) FILTER (is_cancelled) FROM ({silver_sql}) GROUP BY event_date"""


CATALOG_LAYER_TABLES_SQL = " UNION ALL ".join(
    [
        _layer_totals_sql(
            1,
            FEED_BEFORE_LAST_DAY,
            f"WITH {build_cleaning_ctes(FEED_BEFORE_LAST_DAY)} FROM silver",
        ),
        _layer_totals_sql(2, "till_operations", SILVER_BUILD_SQL),
        _layer_totals_sql(3, CORRECTED_FEED, SILVER_MERGE_CORRECTIONS_SQL),
        _layer_totals_sql(4, "till_operations", SILVER_MERGE_CORRECTIONS_SQL),
    ]
)


def _corrected_feed(inputs: Inputs) -> DataFrame:
    return apply_corrections(inputs.raw, inputs.table("till_corrections"))
