"""Tests for the loyalty classifiers, using NumPy reference results and held-out receipts."""

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, when

from tests.brute_force import design_matrix, roc_auc
from tests.building import collect_as_map
from tillhouse.jobs.loyalty import score, train_and_save
from tillhouse.ml import datasets, loyalty, training
from tillhouse.plans import loyalty as plans
from tillhouse.plans.inputs import RECEIPT_DAY
from tillhouse.sources.literals import create_literal_df, to_pandas

KEY = list(loyalty.FEATURES.key)


@pytest.fixture(scope="module")
def receipts(spark, medium_data):
    return to_pandas(plans.receipt_dataset(spark, medium_data))


@pytest.fixture(scope="module")
def scored(spark, medium_data, receipts):
    return to_pandas(plans.loyalty_logistic_scores(spark, medium_data)).merge(receipts)


@pytest.fixture
def odd_receipts(spark):
    """Receipts with a constant hour, null discounts and formats, and a test-only payment method."""
    rows = [
        (
            n,
            "a" if n % 3 else None,
            int(n % 7 + n % 5 > 4),
            n % 7,
            9.5 * n,
            n % 4 * 1.0 or None,
            9,
        )
        + (("CARD", "train") if n < 80 else ("unseen", "test"))
        for n in range(100)
    ]
    schema = """receipt_id long, format string, label int, items long, amount_rub double,
        discount_pct double, hour_msk int, payment_method string, split string"""
    return create_literal_df(spark, rows, schema)


def sigmoid(logits):
    return (1 + np.tanh(logits / 2)) / 2


def log_loss(labels, probabilities):
    return -np.log(np.where(labels == 1, probabilities, 1 - probabilities)).mean()


def test_random_split_holds_out_20_percent_of_each_class(spark, medium_data, scored):
    split = to_pandas(plans.receipt_random_split(spark, medium_data))
    assert len(split.merge(scored)) == len(split) == len(scored)
    for _, group in split.groupby("label"):
        assert (group.split == "test").mean() == pytest.approx(
            0.2, abs=2 / len(group) ** 0.5
        )


def test_random_split_depends_on_seed_but_not_row_order(spark):
    def get_splits(df, **options):
        return collect_as_map(
            datasets.with_random_split(df, **options), "receipt_id", "split"
        )

    df = spark.range(500).toDF("receipt_id")
    assert get_splits(df) == get_splits(df.repartition(3)) != get_splits(df, seed=1)


def test_logistic_model_log_loss_matches_newtons_method(spark, medium_data, scored):
    terms = to_pandas(plans.loyalty_logistic_coefficients(spark, medium_data))
    train = scored[scored.split == "train"]
    features = design_matrix(train, terms)
    features[:, 1:] /= features[:, 1:].std(axis=0, ddof=1)
    np.testing.assert_allclose(
        sigmoid(features @ terms.coefficient), train.probability, atol=1e-3
    )
    assert (terms.coefficient[terms.feature.isin(["items", "discount_pct"])] > 0).all()

    weights = np.zeros(len(terms))
    for _ in range(20):
        newton_probs = sigmoid(features @ weights)
        hessian = features.T * (newton_probs * (1 - newton_probs)) @ features
        weights += np.linalg.lstsq(hessian, features.T @ (train.label - newton_probs))[
            0
        ]
    assert (
        log_loss(train.label, train.probability)
        < log_loss(train.label, newton_probs) + 0.001
    )


def test_evaluation_metrics_match_reference(spark, medium_data, scored):
    test = scored[scored.split == "test"]
    is_member = test.label == 1
    predicted_member = test.probability >= 0.5
    expected = {
        "receipts": len(scored),
        "test_receipts": len(test),
        "true_pos": (is_member & predicted_member).sum(),
        "false_pos": (~is_member & predicted_member).sum(),
        "false_neg": (is_member & ~predicted_member).sum(),
        "true_neg": (~is_member & ~predicted_member).sum(),
        "accuracy": (is_member == predicted_member).mean(),
        "precision": is_member[predicted_member].mean(),
        "recall": predicted_member[is_member].mean(),
        "positive_share": is_member.mean(),
        "roc_auc": roc_auc(test.label, test.probability),
    }
    evaluation = plans.loyalty_model_evaluation(spark, medium_data).first()
    assert evaluation.asDict() == pytest.approx(expected, abs=1e-4)


def test_threshold_curve_matches_reference(spark, medium_data, scored):
    test = scored[scored.split == "test"]
    curve = plans.loyalty_threshold_curve(spark, medium_data).collect()
    assert max(point.picked_receipts for point in curve) == len(test)
    for point in curve:
        selected = test.label[test.probability >= point.threshold]
        expected = (
            len(selected),
            selected.sum(),
            selected.mean(),
            selected.sum() / test.label.sum(),
        )
        assert point[1:] == pytest.approx(expected)


@pytest.mark.parametrize(
    "plan", [plans.loyalty_forest_scores, plans.loyalty_boosted_scores]
)
def test_tree_models_beat_basket_size_baseline_on_holdout_auc(
    spark, medium_data, receipts, plan
):
    scores = to_pandas(plan(spark, medium_data)).merge(receipts)
    assert len(scores) == len(receipts) and scores.probability.between(0, 1).all()
    assert (scores.prediction == (scores.probability >= 0.5)).all()
    test = scores[scores.split == "test"]
    assert roc_auc(test.label, test.probability) > max(
        0.7, roc_auc(test.label, test["items"])
    )


def test_prospects_are_non_members_from_all_days(spark, medium_data, scored):
    prospects = to_pandas(plans.loyalty_card_prospects(spark, medium_data))
    assert prospects.event_date.nunique() == 3
    assert (prospects.offer_card == (prospects.probability >= 0.5)).all()
    train_day_prospects = prospects[prospects.event_date == RECEIPT_DAY].sort_values(
        KEY
    )
    non_members = scored[scored.label == 0].sort_values(KEY)
    np.testing.assert_allclose(
        train_day_prospects.probability, non_members.probability, atol=1e-3
    )


def test_edge_case_receipts_are_scored_without_label_leakage(odd_receipts):
    def fit_and_score(df):
        scores_df = loyalty.with_scores(odd_receipts, loyalty.fit_logistic(df))
        return collect_as_map(scores_df, "receipt_id", "probability")

    baseline = fit_and_score(odd_receipts)
    assert all(0 <= probability <= 1 for probability in baseline.values())
    flipped_label = when(col("split") == "test", 1 - col("label")).otherwise(
        col("label")
    )
    assert fit_and_score(
        odd_receipts.withColumn("label", flipped_label)
    ) == pytest.approx(baseline)


def test_fit_returns_none_for_single_class(odd_receipts):
    members_df = odd_receipts.withColumn("label", lit(1))
    for fit in (loyalty.fit_logistic, loyalty.fit_forest, loyalty.fit_boosted):
        assert fit(members_df) is None
    assert loyalty.evaluate_predictions(
        loyalty.with_scores(members_df, None)
    ).first() == (100, 20, *[None] * 9)


def test_high_cardinality_payment_methods_use_sparse_encoding(spark, odd_receipts):
    codes_df = spark.range(5000).selectExpr(
        "id % 80 receipt_id", "'code ' || id payment_method"
    )
    receipts = odd_receipts.drop("payment_method").join(codes_df, "receipt_id")
    model = loyalty.fit_logistic(receipts)
    assert (
        sum(name == "payment_method" for name, _ in training.get_feature_terms(model))
        == 4999
    )
    assert len(model.transform(receipts).first().features.values) <= 6


def test_saved_model_scores_all_days_and_matches_trained_model(
    spark, medium_data, scored
):
    scores = to_pandas(plans.loyalty_model_reuse(spark, medium_data))
    new = scores[scores.split == "new"]
    known = scores[scores.split != "new"].sort_values(KEY)
    assert (
        RECEIPT_DAY not in set(new.event_date) and new.trained_probability.isna().all()
    )
    assert scores.probability.between(0, 1).all()
    np.testing.assert_allclose(known.probability, known.trained_probability, atol=1e-9)
    np.testing.assert_allclose(
        known.probability, scored.sort_values(KEY).probability, atol=1e-3
    )


def test_retraining_replaces_saved_model_and_scoring_needs_no_label(
    odd_receipts, tmp_path
):
    receipts = odd_receipts.drop("split").withColumn("event_date", lit(RECEIPT_DAY))
    train_and_save(
        receipts.withColumn("label", 1 - col("label")), RECEIPT_DAY, str(tmp_path)
    )
    model = train_and_save(receipts, RECEIPT_DAY, str(tmp_path))
    actual = collect_as_map(
        score(receipts.drop("label"), str(tmp_path)), "receipt_id", "probability"
    )
    assert actual == collect_as_map(
        loyalty.with_scores(receipts, model), "receipt_id", "probability"
    )
