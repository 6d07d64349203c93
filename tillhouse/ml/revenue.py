"""Forecasts of a store's hourly revenue from its format, its region and the hour of day."""

from pyspark.ml import PipelineModel
from pyspark.ml.regression import LinearRegression, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    avg,
    col,
    count,
    count_if,
    desc,
    inline,
    lit,
    struct,
    try_divide,
    var_pop,
    when,
)

from tillhouse.ml.datasets import SEED, TEST, TRAIN, filter_test_rows, train_rows
from tillhouse.ml.training import FeatureSet, first_level, fit, get_feature_terms
from tillhouse.operators.ranking import with_row_number
from tillhouse.sources.literals import create_literal_df

FEATURES = FeatureSet(
    key=("store_id", "event_date", "hour_msk"),
    numeric=("hour_msk",),
    categorical=("format", "region"),
    base_level=first_level,
)

# Every tree processes every row, so a forest benefits from parallelism even on small datasets.
FOREST_TASKS = 8

# The maximum tree depth Spark supports. The minimum leaf size stops these trees earlier.
SPARK_MAX_DEPTH = 30


def fit_mean(store_hours: DataFrame) -> float | None:
    """Return the mean revenue of the training set, used as the baseline forecast."""
    return train_rows(store_hours).agg(avg("revenue_rub")).first()[0]


def fit_linear(store_hours: DataFrame) -> PipelineModel | None:
    """Fit ordinary least squares on the training set in one pass, using the normal equations.

    The iteration limits only matter for collinear or high-dimensional features, where Spark uses
    an iterative solver.
    """
    regression = LinearRegression(labelCol="revenue_rub", maxIter=5000, tol=1e-15)
    return fit(train_rows(store_hours), FEATURES, [regression])


def fit_forest(
    store_hours: DataFrame, trees: int = 200, min_leaf_rows: int = 5
) -> PipelineModel | None:
    """Fit a random forest on the training set to capture nonlinear daily seasonality."""
    forest = RandomForestRegressor(
        labelCol="revenue_rub",
        numTrees=trees,
        minInstancesPerNode=min_leaf_rows,
        maxDepth=SPARK_MAX_DEPTH,
        featureSubsetStrategy="all",
        cacheNodeIds=True,
        seed=SEED,
    )
    return fit(train_rows(store_hours), FEATURES, [forest], min_tasks=FOREST_TASKS)


def with_forecast(
    df: DataFrame, model: PipelineModel | float | None, output_col: str = "forecast_rub"
) -> DataFrame:
    """Add a forecast column from a fitted model or a constant; null if ``model`` is ``None``."""
    if isinstance(model, PipelineModel):
        return model.transform(df).select(
            *df.columns, col("prediction").alias(output_col)
        )
    return df.withColumn(output_col, lit(model).cast("double"))


def evaluate_forecasts(store_hours: DataFrame, *forecast_cols: str) -> DataFrame:
    """Return test set MAE and R-squared, one row per forecast column, named in ``model``."""
    actual = when(col("split") == TEST, col("revenue_rub"))
    scores = [
        struct(
            lit(name).alias("model"),
            count_if(col("split") == TRAIN).alias("train_rows"),
            count(actual).alias("test_rows"),
            avg(F.abs(actual - col(name))).alias("mae_rub"),
            (1 - try_divide(avg((actual - col(name)) ** 2), var_pop(actual))).alias(
                "r2"
            ),
        )
        for name in forecast_cols
    ]
    return store_hours.agg(array(*scores).alias("scores")).select(inline("scores"))


def bias_by_store(forecasts: DataFrame) -> DataFrame:
    """Return test set errors per store. A positive ``bias_rub`` means hourly overprediction."""
    error = col("forecast_rub") - col("revenue_rub")
    return (
        filter_test_rows(forecasts)
        .groupBy("store_id")
        .agg(
            count("*").alias("test_hours"),
            F.sum("revenue_rub").alias("actual_rub"),
            F.sum("forecast_rub").alias("forecast_rub"),
            avg(error).alias("bias_rub"),
            avg(F.abs(error)).alias("mae_rub"),
        )
    )


def feature_importances(spark: SparkSession, forest: PipelineModel | None) -> DataFrame:
    """Rank features by importance: their share of the forest's reduction in squared error."""
    rows = []
    if forest is not None:
        importances = forest.stages[-1].featureImportances.toArray()
        rows = [
            (*term, float(x))
            for term, x in zip(get_feature_terms(forest), importances, strict=True)
        ]
    df = create_literal_df(
        spark, rows, "feature string, level string, importance double"
    )
    return with_row_number(
        df, "rank", desc("importance"), "feature", asc_nulls_last("level")
    )
