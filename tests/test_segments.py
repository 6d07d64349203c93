"""Store segmentation tests: convergence and label order against NumPy, saved models, run log."""

from datetime import date
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from tests.brute_force import silhouette, squared_distances, standardize
from tests.building import collect_as_map
from tillhouse.jobs.segmentation import PROFILE_TABLE, SEGMENTS_TABLE, SegmentationJob
from tillhouse.ml import segments
from tillhouse.ml.fixed_start import segment_from_revenue_bands
from tillhouse.plans import segments as plans
from tillhouse.schemas import StoreFormats
from tillhouse.sources.literals import create_literal_df, to_pandas

FEATURES = list(segments.FEATURES)
HALF_KOPECK_TOLERANCE = 0.005 + 1e-9


@pytest.fixture(scope="module")
def run(spark, small_data):
    return lambda plan, *sort_cols: to_pandas(plan(spark, small_data)).sort_values(
        list(sort_cols)
    )


@pytest.fixture(scope="module")
def published(run):
    return run(plans.store_segments_weekly, "store_id")


@pytest.fixture(scope="module")
def weekly(run, published):
    """Return each store's unrounded features, daily revenue and published segment."""
    features = run(plans.store_features, "store_id").merge(
        published[["store_id", "segment"]]
    )
    return features.assign(daily=features.avg_check_rub * features.receipts_per_day)


@pytest.fixture(scope="module")
def points(weekly):
    return standardize(weekly[FEATURES].to_numpy())


def compute_centroids(points, labels):
    return pd.DataFrame(points).groupby(np.asarray(labels)).mean().to_numpy()


def assert_stable_and_ordered(points, daily_revenue, labels, k):
    assert sorted(set(labels)) == list(range(1, k + 1))
    assert (
        squared_distances(points, compute_centroids(points, labels)).argmin(1) + 1
        == labels
    ).all()
    assert daily_revenue.groupby(np.asarray(labels)).mean().is_monotonic_increasing


def revenue_bands(weekly):
    return (4 * (weekly.daily.rank(method="first") - 1) // len(weekly)).to_numpy(int)


def stores_with_traffic(spark, *traffic):
    schema = """store_id long, store_name string, city string, region string, format string,
        receipts_per_day double, avg_check_rub double, items_per_receipt double,
        cash_share_pct double"""
    rows = [
        (i, None, None, None, None, receipts, 500.0, 4.0, 0.0)
        for i, receipts in enumerate(traffic)
    ]
    return create_literal_df(spark, rows, schema)


def test_weekly_segments_converge_with_lower_inertia_than_revenue_bands(
    published, weekly, points
):
    def compute_inertia(labels):
        return ((points - compute_centroids(points, labels)[labels]) ** 2).sum()

    assert_stable_and_ordered(points, weekly.daily, weekly.segment, k=4)
    assert compute_inertia(weekly.segment - 1) < compute_inertia(revenue_bands(weekly))
    rounded = published[FEATURES].astype(float)
    np.testing.assert_allclose(
        rounded, weekly[FEATURES], rtol=0, atol=HALF_KOPECK_TOLERANCE
    )


def test_dashboard_reports_match_weekly_segments(run, weekly):
    profile = run(plans.segment_profile, "segment")
    by_segment = weekly.groupby("segment")
    assert profile.stores.tolist() == by_segment.size().tolist()
    means = by_segment[FEATURES].mean()
    np.testing.assert_allclose(
        profile[FEATURES].astype(float), means, rtol=0, atol=HALF_KOPECK_TOLERANCE
    )
    assert profile.hypermarkets.sum() == (weekly.format == "hypermarket").sum()

    counts = run(plans.segment_format_counts, "segment", "format")
    expected = weekly.groupby(["segment", "format"], dropna=False).size()
    assert counts.stores.tolist() == expected.tolist()

    labels = run(plans.segment_scatter_points, "store_id").segment_label
    assert labels.tolist() == [f"Сегмент {segment}" for segment in weekly.segment]


def test_k_sweep_reports_silhouette_for_each_k(run, weekly, points):
    trials = run(plans.segment_k_sweep, "k", "store_id").groupby("k")
    assert list(trials.groups) == list(range(2, 9))
    for k, trial in trials:
        labels = trial.segment.to_numpy()
        assert_stable_and_ordered(points, weekly.daily, labels, k)
        assert (trial.segment_stores == np.bincount(labels)[labels]).all()
        np.testing.assert_allclose(trial.silhouette, silhouette(points, labels))


def test_assigns_new_stores_to_nearest_centroid_of_latest_model(
    run, small_data, weekly, points
):
    scenarios = pd.read_parquet(Path(small_data, "store_scenarios.parquet"))
    predictions = run(plans.segment_new_stores, "scenario_id").merge(scenarios)
    assert len(predictions) == len(scenarios) and set(predictions.model_date) == {
        plans.NEXT_WEEK
    }
    complete_rows = predictions.dropna(subset=FEATURES)
    scaled = (complete_rows[FEATURES] - weekly[FEATURES].mean()) / weekly[
        FEATURES
    ].std()
    nearest = squared_distances(
        scaled.to_numpy(), compute_centroids(points, weekly.segment)
    ).argmin(1)
    assert (complete_rows.segment == nearest + 1).all()


def test_run_log_records_every_run(run, weekly, points):
    run_log = run(plans.segment_run_journal, "run_no")
    assert run_log.k.tolist() == [4, 5, 4] and run_log.is_latest.tolist() == [
        False,
        False,
        True,
    ]
    first, second, third = run_log.silhouette
    assert first == third == round(silhouette(points, weekly.segment.to_numpy()), 4)
    assert run_log.date_silhouette.tolist() == pytest.approx(
        [(first + second) / 2] * 2 + [third]
    )


def test_version_comparison_flags_stores_that_changed_segment(run, weekly):
    comparison = run(plans.segment_version_comparison, "store_id")
    assert comparison.new_segment.tolist() == weekly.segment.tolist()
    assert (comparison.moved.isna() == comparison.old_daily_rub.isna()).all()
    matched = comparison.dropna()
    assert (matched.moved == (matched.old_segment != matched.new_segment)).all()
    assert matched.groupby("old_segment").old_daily_rub.mean().is_monotonic_increasing


def test_fixed_init_kmeans_matches_lloyds_algorithm_in_numpy(run, weekly, points):
    prev_labels = None
    labels = revenue_bands(weekly)
    iterations = 0
    centroids = compute_centroids(points, labels)
    while not np.array_equal(prev_labels, labels):
        centroids[np.unique(labels)] = compute_centroids(points, labels)
        distances = squared_distances(points, centroids)
        prev_labels = labels
        labels = distances.argmin(1)
        iterations = iterations + 1
    result = run(plans.store_kmeans_fixed_start, "store_id")
    assert (
        result.segment.tolist()
        == weekly.daily.groupby(labels).mean().rank()[labels].tolist()
    )
    np.testing.assert_allclose(result.distance, distances.min(1) ** 0.5, atol=1e-9)
    assert set(result["rounds"]) == {iterations}


@pytest.mark.parametrize(
    ("traffic", "expected"),
    [
        ((), {}),
        ((5.0,), {0: 1}),
        ((9.0, 5.0, 9.0, 5.0, 5.0), {0: 2, 1: 1, 2: 2, 3: 1, 4: 1}),
    ],
)
def test_segment_count_is_capped_by_distinct_points(spark, traffic, expected):
    scaled_df = segments.standardize(stores_with_traffic(spark, *traffic))
    result = segments.segment(scaled_df)
    assert collect_as_map(result.stores, "store_id", "segment") == expected
    assert result.silhouette() == (pytest.approx(1) if len(traffic) > 1 else None)
    assert (
        collect_as_map(segment_from_revenue_bands(scaled_df), "store_id", "segment")
        == expected
    )


def test_prediction_uses_last_trained_model_regardless_of_model_date(spark, house):
    scaled_df = segments.standardize(
        stores_with_traffic(spark, 1.0, 2.0, 500.0, 501.0, 9000.0)
    )
    SegmentationJob(house).run(scaled_df, date(2026, 9, 14), k=2)
    SegmentationJob(house).run(scaled_df, date(2026, 9, 7), k=3)
    candidates_df = stores_with_traffic(spark, 0.0, 450.0, 1e9, None, np.nan, np.inf)
    predictions = collect_as_map(
        SegmentationJob(house).place(candidates_df), "store_id", "segment"
    )
    assert predictions == {0: 1, 1: 2, 2: 3, 3: None, 4: None, 5: None}
    model_dirs = Path(house.path("models/store_segments")).iterdir()
    assert sorted(model_dir.name for model_dir in model_dirs) == [
        "2026-09-07",
        "2026-09-14",
    ]


def test_rollback_republishes_with_earlier_model_and_custom_format_names(spark, house):
    job = SegmentationJob(house, StoreFormats("большой", "средний", "малый"))
    first_date = date(2026, 9, 7)
    second_date = date(2026, 9, 14)
    current_df = stores_with_traffic(spark, 95.0, 12.0, 99.0, 60.0).fillna(
        {"format": "малый"}
    )
    job.run(
        segments.standardize(stores_with_traffic(spark, 10.0, 11.0, 100.0)),
        first_date,
        k=2,
    )
    job.run(segments.standardize(current_df), second_date, k=3)
    job.roll_back(current_df, first_date)

    published = house.reporting.read(SEGMENTS_TABLE)
    assert collect_as_map(published, "store_id", "segment") == {0: 2, 1: 1, 2: 2, 3: 2}
    assert set(collect_as_map(published, "store_id", "model_date").values()) == {
        first_date
    }
    assert collect_as_map(
        house.reporting.read(PROFILE_TABLE), "segment", "convenience"
    ) == {1: 1, 2: 3}
    assert collect_as_map(job.journal(), "model_date", "k") == {
        first_date: 2,
        second_date: 3,
    }
    with pytest.raises(LookupError, match="no segmentation of 2026-01-01"):
        job.roll_back(current_df, date(2026, 1, 1))


def test_rollback_restores_original_segment_for_most_stores(run, published):
    stores = run(plans.segment_model_rollback, "store_id")
    assert stores.store_id.tolist() == published.store_id.tolist()
    assert (stores.segment.max(), stores.withdrawn_segment.max()) == (4, 7)
    assert (stores.segment == stores.trained_segment).mean() > 0.5
