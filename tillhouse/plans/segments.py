"""Plans that segment stores by their sales patterns."""

from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillhouse.jobs.segmentation import PROFILE_TABLE, SEGMENTS_TABLE, SegmentationJob
from tillhouse.ml import datasets, segments
from tillhouse.ml.fixed_start import segment_from_revenue_bands
from tillhouse.plans.inputs import LAST_DAY, open_inputs
from tillhouse.plans.shared_sql import ACTIVE_SALES_CTE
from tillhouse.plans.workspace import Workspace
from tillhouse.session import checkpoint, run_concurrently

THIS_WEEK = date(2026, 9, 7)
NEXT_WEEK = date(2026, 9, 14)

_FEATURE_INPUTS = ("receipt_id", "payment_method")


def store_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each store's daily receipts, average receipt value, basket size and cash share."""
    inputs = open_inputs(spark, data_dir)
    return datasets.store_features(inputs.silver(*_FEATURE_INPUTS), inputs.stores)


STORE_FEATURES_SQL = f"""
WITH {ACTIVE_SALES_CTE},
receipts AS (
    SELECT store_id, event_date, receipt_id, count(*) AS items,
           sum(price_paid_kop) / 100 AS amount_rub, min(payment_method) = 'CASH' AS in_cash
    FROM live_sales GROUP BY ALL)
SELECT store_id, store_name, city, region, format,
       count(*) / count(DISTINCT event_date) AS receipts_per_day, avg(amount_rub) AS avg_check_rub,
       avg(items) AS items_per_receipt, 100 * count(*) FILTER (in_cash) / count(*) AS cash_share_pct
FROM receipts JOIN stores USING (store_id) GROUP BY ALL
"""


def store_segments_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the weekly segmentation job and return the published segment table."""
    workspace = Workspace(spark)
    SegmentationJob(workspace).run(_scaled_stores(spark, data_dir), THIS_WEEK)
    return workspace.reporting.read(SEGMENTS_TABLE)


def segment_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return each segment's size, feature means and store format mix."""
    profile_df = segments.profile_segments(_segmented_stores(spark, data_dir))
    return Workspace(spark).published(PROFILE_TABLE, profile_df)


def segment_format_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stores by segment and format to check whether segments just replicate the formats."""
    return segments.format_counts(_segmented_stores(spark, data_dir))


def segment_scatter_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the dashboard's store scatter plot data from the published segments."""
    segments_df = segments.format_for_publication(_segmented_stores(spark, data_dir))
    return segments.scatter_points(
        Workspace(spark).published(SEGMENTS_TABLE, segments_df)
    )


def segment_k_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report segments, their sizes and silhouette scores for k from 2 to 8, to help select k."""
    return segments.sweep_k(_scaled_stores(spark, data_dir), range(2, 9))


def segment_new_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict segments for prospective stores using the newer of two saved models."""
    workspace = Workspace(spark)
    scaled_stores = _scaled_stores(spark, data_dir)
    job = SegmentationJob(workspace)
    job.run(scaled_stores, THIS_WEEK, k=5)
    job.run(scaled_stores, NEXT_WEEK, k=4)
    predictions_df = job.place(open_inputs(spark, data_dir).table("store_scenarios"))
    return predictions_df.select("scenario_id", "model_date", "cluster", "segment")


def segment_run_journal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the run log after three training runs, the first two with the same model date."""
    workspace = Workspace(spark)
    scaled_stores = _scaled_stores(spark, data_dir)
    job = SegmentationJob(workspace)
    for model_date, k in ((THIS_WEEK, 4), (THIS_WEEK, 5), (NEXT_WEEK, 4)):
        job.run(scaled_stores, model_date, k)
    return job.journal().select(
        "run_no",
        "model_date",
        "k",
        "stores",
        "silhouette",
        "date_silhouette",
        "is_latest",
    )


def segment_version_comparison(
    spark: SparkSession, data_dir: str, day: date = LAST_DAY
) -> DataFrame:
    """Report segment changes between models trained on sales before ``day`` and on all sales."""
    inputs = open_inputs(spark, data_dir)
    job = SegmentationJob(Workspace(spark))
    silver_df = inputs.silver(*_FEATURE_INPUTS)

    def build_scaled_features(sales_df: DataFrame) -> segments.ScaledStores:
        return segments.standardize(datasets.store_features(sales_df, inputs.stores))

    prior_sales_df = silver_df.filter(col("event_date") < day)
    old_features, new_features = run_concurrently(
        spark,
        partial(build_scaled_features, prior_sales_df),
        partial(build_scaled_features, silver_df),
    )
    old_run = job.run(old_features, day)
    new_run = job.run(new_features, day + timedelta(days=1))
    return segments.moves(old_run.stores, new_run.stores)


def segment_model_rollback(
    spark: SparkSession, data_dir: str, day: date = LAST_DAY
) -> DataFrame:
    """Return store segments after rolling back to the model trained on sales before ``day``."""
    inputs = open_inputs(spark, data_dir)
    workspace = Workspace(spark)
    job = SegmentationJob(workspace)
    silver_df = inputs.silver(*_FEATURE_INPUTS)
    prior_features_df = datasets.store_features(
        silver_df.filter(col("event_date") < day), inputs.stores
    )
    current_features_df = checkpoint(datasets.store_features(silver_df, inputs.stores))
    runs = {
        "trained_segment": job.run(
            segments.standardize(prior_features_df), THIS_WEEK, k=4
        ),
        "withdrawn_segment": job.run(
            segments.standardize(current_features_df), NEXT_WEEK, k=7
        ),
    }
    job.roll_back(current_features_df, THIS_WEEK)
    segments_df = workspace.reporting.read(SEGMENTS_TABLE)
    for column_name, run in runs.items():
        assignments_df = run.stores.select(
            "store_id", col("segment").alias(column_name)
        )
        segments_df = segments_df.join(assignments_df, "store_id", "left")
    return segments_df.select("store_id", "format", "model_date", *runs, "segment")


def store_kmeans_fixed_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment stores using k-means with deterministic initialization, so no seed is needed."""
    return segment_from_revenue_bands(_scaled_stores(spark, data_dir))


def _scaled_stores(spark: SparkSession, data_dir: str) -> segments.ScaledStores:
    return segments.standardize(store_features(spark, data_dir))


def _segmented_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    return segments.segment(_scaled_stores(spark, data_dir)).stores
