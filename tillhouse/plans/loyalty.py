"""Plans that classify receipts by loyalty membership, using models trained on a single ``day``."""

import logging
from datetime import date

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from tillhouse.jobs.loyalty import score, train_and_save
from tillhouse.ml import datasets, loyalty
from tillhouse.ml.training import coefficients
from tillhouse.plans.inputs import RECEIPT_DAY, open_inputs
from tillhouse.plans.shared_sql import ACTIVE_SALES_CTE
from tillhouse.plans.workspace import Workspace
from tillhouse.session import checkpoint

log = logging.getLogger(__name__)


def receipt_dataset(
    spark: SparkSession, data_dir: str, day: date = RECEIPT_DAY
) -> DataFrame:
    """Return the day's receipts with their features and loyalty label."""
    return _filter_by_day(_load_receipts(spark, data_dir), day).select(
        "receipt_id",
        "label",
        "items",
        "amount_rub",
        "discount_pct",
        "payment_method",
        "format",
        "hour_msk",
    )


RECEIPT_DATASET_SQL = f"""
WITH {ACTIVE_SALES_CTE}
SELECT receipt_id, CAST(bool_or(is_loyalty) AS INTEGER) AS label, count(*) AS items,
       sum(price_paid_kop) / 100 AS amount_rub,
       100 * (1 - sum(price_paid_kop) / nullif(sum(price_regular_kop), 0)) AS discount_pct,
       min(payment_method) AS payment_method, format,
       CAST(hour(min(event_ts)) AS INTEGER) AS hour_msk
FROM live_sales WHERE event_date = DATE '2026-09-05' GROUP BY receipt_id, format
"""


def receipt_class_means(
    spark: SparkSession, data_dir: str, day: date = RECEIPT_DAY
) -> DataFrame:
    """Return the mean receipt features for members and non-members."""
    return datasets.class_means(receipt_dataset(spark, data_dir, day))


RECEIPT_CLASS_MEANS_SQL = f"""
SELECT label, count(*) AS receipts, avg(items) AS items, avg(amount_rub) AS amount_rub,
       avg(discount_pct) AS discount_pct
FROM ({RECEIPT_DATASET_SQL}) GROUP BY label
"""


def payment_label_pivot(
    spark: SparkSession, data_dir: str, day: date = RECEIPT_DAY
) -> DataFrame:
    """Count receipts by payment method, pivoted on the loyalty label."""
    return datasets.pivot_labels_by_payment(receipt_dataset(spark, data_dir, day))


PAYMENT_LABEL_PIVOT_SQL = f"""
SELECT payment_method, nullif(count(*) FILTER (label = 0), 0) AS label_0,
       nullif(count(*) FILTER (label = 1), 0) AS label_1
FROM ({RECEIPT_DATASET_SQL}) GROUP BY payment_method
"""


def receipt_random_split(
    spark: SparkSession, data_dir: str, day: date = RECEIPT_DAY
) -> DataFrame:
    """Assign each receipt to train or test using a reproducible 80/20 random split."""
    receipts_df = datasets.with_random_split(receipt_dataset(spark, data_dir, day))
    return receipts_df.select(*loyalty.FEATURES.key, "label", "split")


def loyalty_logistic_scores(
    spark: SparkSession, data_dir: str, day: date = RECEIPT_DAY
) -> DataFrame:
    """Score each receipt with a logistic regression model."""
    receipts_df = _split_receipts(spark, data_dir, day)
    return _score_receipts(receipts_df, loyalty.fit_logistic(receipts_df))


def loyalty_model_evaluation(
    spark: SparkSession, data_dir: str, day: date = RECEIPT_DAY
) -> DataFrame:
    """Return the logistic model's test-set confusion matrix, accuracy, precision, recall and AUC."""
    return loyalty.evaluate_predictions(loyalty_logistic_scores(spark, data_dir, day))


def loyalty_threshold_curve(
    spark: SparkSession, data_dir: str, day: date = RECEIPT_DAY
) -> DataFrame:
    """Return the logistic model's precision and recall at each decision threshold."""
    return loyalty.precision_recall_curve(loyalty_logistic_scores(spark, data_dir, day))


def loyalty_logistic_coefficients(
    spark: SparkSession, data_dir: str, day: date = RECEIPT_DAY
) -> DataFrame:
    """Return the logistic model's standardized coefficients. Positive values predict membership."""
    return coefficients(
        spark, loyalty.fit_logistic(_split_receipts(spark, data_dir, day))
    )


def loyalty_forest_scores(
    spark: SparkSession, data_dir: str, day: date = RECEIPT_DAY
) -> DataFrame:
    """Score each receipt with a random forest."""
    receipts_df = _split_receipts(spark, data_dir, day)
    return _score_receipts(receipts_df, loyalty.fit_forest(receipts_df))


def loyalty_boosted_scores(
    spark: SparkSession, data_dir: str, day: date = RECEIPT_DAY
) -> DataFrame:
    """Score each receipt with gradient-boosted trees and log the confusion matrix."""
    receipts_df = _split_receipts(spark, data_dir, day)
    scored_df = _score_receipts(receipts_df, loyalty.fit_boosted(receipts_df))
    for row in loyalty.confusion_counts(scored_df).collect():
        log.info("label %s, prediction %s: %d receipts", *row)
    return scored_df


def loyalty_card_prospects(
    spark: SparkSession, data_dir: str, day: date = RECEIPT_DAY
) -> DataFrame:
    """Score non-member receipts from all days with the logistic model and flag card prospects."""
    receipts_df = _load_receipts(spark, data_dir)
    model = loyalty.fit_logistic(
        checkpoint(datasets.with_random_split(_filter_by_day(receipts_df, day)))
    )
    return loyalty.find_card_prospects(receipts_df, model)


def loyalty_model_reuse(
    spark: SparkSession, data_dir: str, day: date = RECEIPT_DAY
) -> DataFrame:
    """Score all receipts with the saved model, alongside the training day's pre-save scores."""
    receipts_df = checkpoint(_load_receipts(spark, data_dir))
    model_path = Workspace(spark).path("model")
    model = train_and_save(receipts_df, day, model_path)
    is_training_day = col("event_date") == day
    baseline_df = loyalty.with_scores(
        datasets.with_random_split(receipts_df), model
    ).select(
        *receipts_df.columns,
        when(is_training_day, col("split")).otherwise("new").alias("split"),
        when(is_training_day, col("probability")).alias("trained_probability"),
    )
    scored_df = (
        score(baseline_df, model_path)
        if model
        else loyalty.with_scores(baseline_df, None)
    )
    output_cols = ("label", "split", "trained_probability", "probability", "prediction")
    return scored_df.select("event_date", *loyalty.FEATURES.key, *output_cols)


def _load_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = open_inputs(spark, data_dir)
    silver_df = inputs.silver(
        "receipt_id", "is_loyalty", "price_regular_kop", "payment_method"
    )
    return datasets.receipts(silver_df, inputs.stores)


def _filter_by_day(receipts: DataFrame, day: date) -> DataFrame:
    return receipts.filter(col("event_date") == day)


def _split_receipts(spark: SparkSession, data_dir: str, day: date) -> DataFrame:
    return checkpoint(datasets.with_random_split(receipt_dataset(spark, data_dir, day)))


def _score_receipts(receipts: DataFrame, model: PipelineModel | None) -> DataFrame:
    scored_df = loyalty.with_scores(receipts, model)
    return scored_df.select(
        *loyalty.FEATURES.key, "label", "split", "probability", "prediction"
    )
