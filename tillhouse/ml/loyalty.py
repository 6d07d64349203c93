"""Classifiers that predict whether a receipt belongs to a loyalty member."""

from pyspark.ml import Estimator, PipelineModel
from pyspark.ml.classification import (
    GBTClassifier,
    LogisticRegression,
    RandomForestClassifier,
)
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, desc, floor, lit, try_divide, when

from tillhouse.ml.datasets import SEED, TEST, filter_test_rows, train_rows
from tillhouse.ml.training import FeatureSet, fit, rarest_level

FEATURES = FeatureSet(
    key=("receipt_id", "format"),
    numeric=("items", "amount_rub", "discount_pct", "hour_msk"),
    categorical=("payment_method", "format"),
    base_level=rarest_level,
)

# Minimum probability at which a receipt is classified as a member's.
THRESHOLD = 0.5


def fit_logistic(receipts: DataFrame) -> PipelineModel | None:
    """Fit unregularised logistic regression, scaling features so coefficients are comparable."""
    scaler = StandardScaler(inputCol="features", outputCol="scaled", withMean=False)
    return _fit(receipts, scaler, LogisticRegression(featuresCol="scaled", maxIter=200))


def fit_forest(
    receipts: DataFrame, trees: int = 50, max_depth: int = 8
) -> PipelineModel | None:
    """Fit a random forest. All trees are trained together, with one pass per depth level."""
    return _fit(
        receipts, RandomForestClassifier(numTrees=trees, maxDepth=max_depth, seed=SEED)
    )


def fit_boosted(
    receipts: DataFrame, trees: int = 50, max_depth: int = 5
) -> PipelineModel | None:
    """Fit gradient-boosted trees, where each tree corrects the errors of the previous ones."""
    return _fit(receipts, GBTClassifier(maxIter=trees, maxDepth=max_depth, seed=SEED))


def with_scores(receipts: DataFrame, model: PipelineModel | None) -> DataFrame:
    """Add the membership ``probability`` and ``prediction``. Both are null without a model."""
    if model is None:
        scored = receipts.withColumn("probability", lit(None).cast("double"))
    else:
        member_probability = vector_to_array(col("probability"))[1].alias("probability")
        scored = model.transform(receipts).select(*receipts.columns, member_probability)
    return scored.withColumn(
        "prediction", (col("probability") >= THRESHOLD).cast("int")
    )


def confusion_counts(scored: DataFrame) -> DataFrame:
    """Count receipts by label and prediction."""
    return scored.groupBy("label", "prediction").agg(F.count("*").alias("receipts"))


def roc_auc(scored: DataFrame) -> float | None:
    """Return the exact ROC AUC, or ``None`` unless both classes have scored rows."""
    valid_df = scored.select("label", "probability").dropna()
    if not _has_both_labels(valid_df):
        return None
    return BinaryClassificationEvaluator(
        rawPredictionCol="probability", numBins=0
    ).evaluate(valid_df)


def evaluate_predictions(scored: DataFrame) -> DataFrame:
    """Return one row with the confusion matrix and classification metrics for the test split."""
    is_test = col("split") == TEST

    def count_outcome(label: int, prediction: int) -> Column:
        count = count_if(
            is_test & (col("label") == label) & (col("prediction") == prediction)
        )
        return when(F.count("prediction") > 0, count)

    counts = scored.agg(
        F.count("*").alias("receipts"),
        count_if(is_test).alias("test_receipts"),
        count_outcome(1, 1).alias("true_pos"),
        count_outcome(0, 1).alias("false_pos"),
        count_outcome(1, 0).alias("false_neg"),
        count_outcome(0, 0).alias("true_neg"),
    )
    true_pos = col("true_pos")
    actual_pos = col("true_pos") + col("false_neg")
    return counts.withColumns(
        {
            "accuracy": try_divide(true_pos + col("true_neg"), "test_receipts"),
            "precision": try_divide(true_pos, true_pos + col("false_pos")),
            "recall": try_divide(true_pos, actual_pos),
            "positive_share": try_divide(actual_pos, "test_receipts"),
            "roc_auc": lit(roc_auc(filter_test_rows(scored))).cast("double"),
        }
    )


def precision_recall_curve(scored: DataFrame, num_bins: int = 20) -> DataFrame:
    """Compute test precision and recall at multiples of ``1 / num_bins``, skipping empty bins.

    Receipts are aggregated by bin first, so the cumulative sums scan only one row per bin.
    """
    bin_counts = (
        filter_test_rows(scored.dropna(subset="probability"))
        .groupBy((floor(col("probability") * num_bins) / num_bins).alias("threshold"))
        .agg(F.count("*").alias("receipts"), F.sum("label").alias("members"))
    )
    running_window = Window.orderBy(desc("threshold"))
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    predicted_pos = F.sum("receipts").over(running_window)
    true_pos = F.sum("members").over(running_window)
    return bin_counts.select(
        "threshold",
        predicted_pos.alias("picked_receipts"),
        true_pos.alias("picked_members"),
        (true_pos / predicted_pos).alias("precision"),
        try_divide(true_pos, F.sum("members").over(full_window)).alias("recall"),
    )


def find_card_prospects(receipts: DataFrame, model: PipelineModel | None) -> DataFrame:
    """Score non-member receipts, setting ``offer_card`` where the model predicts membership."""
    return with_scores(receipts.filter(col("label") == 0), model).select(
        "event_date",
        "receipt_id",
        "format",
        "items",
        "amount_rub",
        "probability",
        col("prediction").cast("boolean").alias("offer_card"),
    )


def _fit(receipts: DataFrame, *stages: Estimator) -> PipelineModel | None:
    train_df = train_rows(receipts).filter(col("label").isNotNull())
    return fit(train_df, FEATURES, stages, class_label="label")


def _has_both_labels(df: DataFrame) -> bool:
    return bool(df.agg(F.min("label") < F.max("label")).first()[0])
