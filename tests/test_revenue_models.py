"""Tests for the revenue forecasts, using NumPy least squares and errors on the held-out day."""

from datetime import date

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from tests.brute_force import design_matrix
from tests.building import values
from tillhouse.ml import revenue
from tillhouse.ml.training import coefficients, first_level, rarest_level
from tillhouse.plans import forecasts
from tillhouse.sources.literals import create_literal_df, to_pandas

KEY = list(revenue.FEATURES.key)


@pytest.fixture(scope="module")
def store_hours(spark, medium_data):
    return to_pandas(forecasts.store_hour_dataset(spark, medium_data))


@pytest.fixture
def odd_hours(spark):
    """Store-hour rows with collinear format and region, a null level and a test-only level."""
    store_specs = [
        (1, "b", "x", "train"),
        (2, None, None, "train"),
        (3, "unseen", "x", "test"),
    ]
    rows = [
        (
            store_id,
            store_format,
            region,
            date(2026, 9, 4),
            hour,
            100.0 * store_id + 2 * hour,
            split,
        )
        for store_id, store_format, region, split in store_specs
        for hour in range(24)
    ]
    schema = """store_id long, format string, region string, event_date date, hour_msk int,
        revenue_rub double, split string"""
    return create_literal_df(spark, rows, schema)


def test_linear_model_matches_least_squares_solution(spark, medium_data, store_hours):
    terms = to_pandas(forecasts.revenue_linear_coefficients(spark, medium_data))
    train = store_hours[store_hours.split == "train"]
    for feature in ("format", "region"):
        omitted_levels = set(train[feature]) - set(
            terms.level[terms.feature == feature]
        )
        assert omitted_levels == {train[feature].dropna().min()}
    solution = np.linalg.lstsq(design_matrix(train, terms), train.revenue_rub)[0]
    np.testing.assert_allclose(terms.coefficient, solution, rtol=1e-6)

    test = to_pandas(forecasts.revenue_linear_forecast(spark, medium_data)).merge(
        store_hours
    )
    assert len(test) == len(store_hours) - len(train)
    np.testing.assert_allclose(
        test.forecast_rub, design_matrix(test, terms) @ solution, rtol=1e-6
    )


def test_mae_ranks_forest_then_linear_then_mean_baseline(spark, medium_data):
    metrics = to_pandas(forecasts.revenue_model_comparison(spark, medium_data))
    assert metrics.sort_values("mae_rub").model.tolist() == ["forest", "linear", "mean"]
    assert metrics.train_rows.nunique() == metrics.test_rows.nunique() == 1


def test_forest_forecasts_depend_only_on_features_and_match_store_metrics(
    spark, small_data
):
    dataset = to_pandas(forecasts.store_hour_dataset(spark, small_data))
    predictions = to_pandas(forecasts.revenue_forest_forecast(spark, small_data)).merge(
        dataset
    )
    train = predictions[predictions.split == "train"]
    test = predictions[predictions.split == "test"]
    assert len(predictions) == len(dataset)
    assert predictions.forecast_rub.between(
        train.revenue_rub.min(), train.revenue_rub.max()
    ).all()
    feature_groups = predictions.groupby(["format", "region", "hour_msk"], dropna=False)
    assert feature_groups.forecast_rub.nunique().max() == 1

    bias = to_pandas(forecasts.store_forecast_bias(spark, small_data)).sort_values(
        "store_id"
    )
    errors = test.forecast_rub - test.revenue_rub
    np.testing.assert_allclose(bias.bias_rub, errors.groupby(test.store_id).mean())
    np.testing.assert_allclose(bias.mae_rub, errors.abs().groupby(test.store_id).mean())


def test_forest_assigns_importance_to_format_and_hour(spark, small_data):
    importances = to_pandas(
        forecasts.revenue_forest_importances(spark, small_data)
    ).sort_values("rank")
    assert importances.importance.is_monotonic_decreasing
    assert importances.importance.sum() == pytest.approx(1)
    by_feature = importances.groupby("feature").importance.sum()
    assert by_feature["format"] >= 0.2 and by_feature["hour_msk"] > 0


def test_linear_model_handles_collinear_null_and_unseen_levels(odd_hours):
    predictions = to_pandas(
        revenue.with_forecast(odd_hours, revenue.fit_linear(odd_hours))
    )
    train = predictions[predictions.split == "train"]
    np.testing.assert_allclose(train.forecast_rub, train.revenue_rub, rtol=1e-6)
    assert np.isfinite(predictions.forecast_rub).all()


def test_forest_is_independent_of_row_order_and_holdout_revenue(odd_hours):
    def fit_and_forecast(df):
        forecast_df = revenue.with_forecast(odd_hours, revenue.fit_forest(df, trees=5))
        return to_pandas(forecast_df).sort_values(KEY).forecast_rub.tolist()

    perturbed_revenue = when(col("split") == "test", 1e9).otherwise(col("revenue_rub"))
    perturbed_df = odd_hours.withColumn("revenue_rub", perturbed_revenue).repartition(3)
    assert fit_and_forecast(perturbed_df) == fit_and_forecast(odd_hours)


def test_fit_returns_none_without_training_rows(spark, odd_hours):
    test_df = odd_hours.where("split = 'test'")
    for fit in (revenue.fit_mean, revenue.fit_linear, revenue.fit_forest):
        assert fit(test_df) is None
    forecast_df = revenue.with_forecast(test_df, None)
    assert set(values(forecast_df, "forecast_rub")) == {None}
    assert revenue.evaluate_forecasts(forecast_df, "forecast_rub").first()[1:] == (
        0,
        24,
        None,
        None,
    )
    assert (
        coefficients(spark, None).isEmpty()
        and revenue.feature_importances(spark, None).isEmpty()
    )


def test_reference_levels_use_code_point_order_with_nulls_last():
    assert first_level({None: 1, "a": 1, "Z": 1}) == "Z"
    assert rarest_level({None: 2, "a": 1, "Z": 1}) == "a"
    assert rarest_level({None: 1, "a": 1, "Z": 5}) is None


def test_forest_trees_stay_below_max_depth(spark, store_hours):
    forest = revenue.fit_forest(spark.createDataFrame(store_hours), trees=10)
    depths = [tree.depth for tree in forest.stages[-1].trees]
    assert 10 < min(depths) <= max(depths) < revenue.SPARK_MAX_DEPTH
