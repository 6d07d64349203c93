"""Hourly revenue forecasts per store. Models are trained only on dates before ``day``."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillhouse.ml import datasets, revenue
from tillhouse.ml.training import coefficients
from tillhouse.plans.inputs import LAST_DAY, open_inputs
from tillhouse.plans.shared_sql import ACTIVE_SALES_CTE
from tillhouse.session import checkpoint, run_concurrently


def store_hour_dataset(
    spark: SparkSession, data_dir: str, day: date = LAST_DAY
) -> DataFrame:
    """Aggregate revenue by store and hour, with a time-based train/test split."""
    inputs = open_inputs(spark, data_dir)
    return datasets.build_store_hours(inputs.silver(), inputs.stores, test_from=day)


STORE_HOUR_DATASET_SQL = f"""
WITH {ACTIVE_SALES_CTE}
SELECT store_id, format, region, event_date, CAST(hour(event_ts) AS INTEGER) AS hour_msk,
       sum(price_paid_kop) / 100 AS revenue_rub,
       if(event_date < DATE '2026-09-06', 'train', 'test') AS split
FROM live_sales GROUP BY ALL
"""


def hour_format_mean_revenue(
    spark: SparkSession, data_dir: str, day: date = LAST_DAY
) -> DataFrame:
    """Compute mean store revenue by hour of day, in thousands of roubles, pivoted by format."""
    return datasets.mean_revenue_by_format(store_hour_dataset(spark, data_dir, day))


HOUR_FORMAT_MEAN_REVENUE_SQL = f"""
SELECT hour_msk, avg(revenue_rub) FILTER (format = 'hypermarket') / 1000 AS hypermarket,
       avg(revenue_rub) FILTER (format = 'supermarket') / 1000 AS supermarket,
       avg(revenue_rub) FILTER (format = 'convenience') / 1000 AS convenience
FROM ({STORE_HOUR_DATASET_SQL}) GROUP BY hour_msk
"""


def revenue_baseline_metrics(
    spark: SparkSession, data_dir: str, day: date = LAST_DAY
) -> DataFrame:
    """Compute test metrics for a baseline that always predicts the training mean."""
    store_hours = _checkpoint_store_hours(spark, data_dir, day)
    train_mean = revenue.fit_mean(store_hours)
    metrics = revenue.evaluate_forecasts(
        revenue.with_forecast(store_hours, train_mean), "forecast_rub"
    )
    forecast = lit(train_mean).cast("double").alias("forecast_rub")
    return metrics.select("train_rows", "test_rows", forecast, "mae_rub", "r2")


REVENUE_BASELINE_METRICS_SQL = f"""
WITH store_hours AS ({STORE_HOUR_DATASET_SQL}),
train AS (SELECT count(*) AS n, avg(revenue_rub) AS mean FROM store_hours WHERE split = 'train'),
test AS (
    SELECT revenue_rub, revenue_rub - (SELECT mean FROM train) AS miss
    FROM store_hours WHERE split = 'test')
SELECT (SELECT n FROM train) AS train_rows, count(*) AS test_rows,
       (SELECT mean FROM train) AS forecast_rub, avg(abs(miss)) AS mae_rub,
       1 - sum(miss * miss) / nullif(var_pop(revenue_rub) * count(*), 0) AS r2
FROM test
"""


def revenue_linear_forecast(
    spark: SparkSession, data_dir: str, day: date = LAST_DAY
) -> DataFrame:
    """Forecast revenue for the store-hours in the test set with a linear model."""
    store_hours = _checkpoint_store_hours(spark, data_dir, day)
    model = revenue.fit_linear(store_hours)
    forecast = revenue.with_forecast(datasets.filter_test_rows(store_hours), model)
    return forecast.select(*revenue.FEATURES.key, "revenue_rub", "forecast_rub")


def revenue_linear_coefficients(
    spark: SparkSession, data_dir: str, day: date = LAST_DAY
) -> DataFrame:
    """Return the linear model's coefficient for each format, region and hour, in roubles."""
    return coefficients(
        spark, revenue.fit_linear(_checkpoint_store_hours(spark, data_dir, day))
    )


def revenue_forest_forecast(
    spark: SparkSession, data_dir: str, day: date = LAST_DAY
) -> DataFrame:
    """Forecast revenue for every store-hour with a random forest, for cashier shift planning."""
    store_hours = _checkpoint_store_hours(spark, data_dir, day)
    forecast = revenue.with_forecast(store_hours, revenue.fit_forest(store_hours))
    return forecast.select(
        *revenue.FEATURES.key, "split", "revenue_rub", "forecast_rub"
    )


def revenue_forest_importances(
    spark: SparkSession, data_dir: str, day: date = LAST_DAY
) -> DataFrame:
    """Return the top feature importances of the random forest revenue model."""
    return revenue.feature_importances(
        spark, revenue.fit_forest(_checkpoint_store_hours(spark, data_dir, day))
    )


def revenue_model_comparison(
    spark: SparkSession, data_dir: str, day: date = LAST_DAY
) -> DataFrame:
    """Compare test metrics for the mean baseline, linear model and random forest."""
    store_hours = _checkpoint_store_hours(spark, data_dir, day)
    trainers = {
        "mean": revenue.fit_mean,
        "linear": revenue.fit_linear,
        "forest": revenue.fit_forest,
    }
    models = run_concurrently(
        spark, *(partial(fit, store_hours) for fit in trainers.values())
    )
    forecasts = store_hours
    for name, model in zip(trainers, models, strict=True):
        forecasts = revenue.with_forecast(forecasts, model, name)
    return revenue.evaluate_forecasts(forecasts, *trainers)


def store_forecast_bias(
    spark: SparkSession, data_dir: str, day: date = LAST_DAY
) -> DataFrame:
    """Compute the random forest's forecast bias per store on the test day."""
    return revenue.bias_by_store(revenue_forest_forecast(spark, data_dir, day))


def _checkpoint_store_hours(spark: SparkSession, data_dir: str, day: date) -> DataFrame:
    return checkpoint(store_hour_dataset(spark, data_dir, day))
