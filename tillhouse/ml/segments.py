"""Store segmentation using k-means over four standardized features.

K-means cluster ids are arbitrary. Segments are the same clusters numbered from 1 by ascending
mean daily revenue, so that a segment keeps its meaning across training runs.
"""

import math
from collections.abc import Iterable
from dataclasses import dataclass
from functools import partial

from pyspark.ml import Pipeline, PipelineModel, Transformer
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import ClusteringEvaluator
from pyspark.ml.feature import SQLTransformer, StandardScaler, VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    concat_ws,
    count_distinct,
    count_if,
    forall,
    lit,
)

from tillhouse.functions.money import MONEY_DECIMAL
from tillhouse.ml.datasets import SEED
from tillhouse.ml.training import repartition_deterministically
from tillhouse.operators.reconciliation import union_reports
from tillhouse.schemas import StoreFormats
from tillhouse.session import cached, checkpoint, run_concurrently

FEATURES = ("receipts_per_day", "avg_check_rub", "items_per_receipt", "cash_share_pct")
DEFAULT_SEGMENTS = 4

# The segment label prefix used in dashboards, and the profile column for each store format.
SEGMENT_LABEL = "Сегмент"
FORMAT_COLUMNS = ("hypermarkets", "supermarkets", "convenience")

# K-means runs to convergence. A run that leaves a cluster empty is retried with a new seed.
MAX_ITERATIONS = 1000
CONVERGENCE_TOLERANCE = 1e-12
MAX_STARTS = 20


def daily_revenue() -> Column:
    """Return a store's mean revenue per day with sales."""
    return col("avg_check_rub") * col("receipts_per_day")


@dataclass(frozen=True)
class ScaledStores:
    """Stores with a standardized ``features`` vector, reusable across clustering runs."""

    rows: DataFrame
    scaling: PipelineModel | None
    count: int
    distinct_points: int


@dataclass(frozen=True)
class Segmentation:
    """Stores with their ``segment``, and the model that predicts it from raw features."""

    stores: DataFrame
    model: PipelineModel | None
    segments: int

    def silhouette(self) -> float | None:
        """Return the mean silhouette score (squared Euclidean), or ``None`` below two segments."""
        if self.segments < 2:
            return None
        return ClusteringEvaluator(predictionCol="segment").evaluate(self.stores)


def standardize(features: DataFrame) -> ScaledStores:
    """Scale features to zero mean and unit variance so traffic does not dominate distances."""
    stages = [
        VectorAssembler(inputCols=list(FEATURES), outputCol="unscaled"),
        StandardScaler(inputCol="unscaled", outputCol="features", withMean=True),
    ]
    with cached(features):
        count, distinct_points = features.agg(
            F.count("*"), count_distinct(*FEATURES)
        ).first()
        if count == 0:
            return ScaledStores(features.limit(0), None, 0, 0)
        partitioned_df = repartition_deterministically(features, ["store_id"], count)
        scaler = Pipeline(stages=stages).fit(partitioned_df)
        scaled_df = checkpoint(scaler.transform(partitioned_df).drop("unscaled"))
    return ScaledStores(scaled_df, scaler, count, distinct_points)


def segment(
    stores: ScaledStores, k: int = DEFAULT_SEGMENTS, seed: int = SEED
) -> Segmentation:
    """Cluster the stores into ``k`` segments, capped at the number of distinct feature vectors."""
    if stores.scaling is None:
        return Segmentation(
            stores.rows.withColumn("segment", lit(None).cast("int")), None, 0
        )
    num_segments = min(k, stores.distinct_points)
    for attempt in range(MAX_STARTS):
        cluster_model = _fit_clusters(stores, k, seed, attempt)
        clustered_df = cluster_model.transform(stores.rows)
        clusters = clusters_by_revenue(clustered_df)
        if len(clusters) == num_segments:
            segment_mapper = build_segment_mapper(clusters)
            model = PipelineModel(
                [*stores.scaling.stages, cluster_model, segment_mapper]
            )
            return Segmentation(
                segment_mapper.transform(clustered_df), model, num_segments
            )
    raise RuntimeError(f"k-means left a cluster empty from each of {MAX_STARTS} starts")


def clusters_by_revenue(clustered_df: DataFrame) -> list[int]:
    """Return non-empty cluster ids by ascending mean daily revenue, then by lowest store id."""
    clusters = clustered_df.groupBy("cluster").agg(
        avg(daily_revenue()), F.min("store_id")
    )
    return [row.cluster for row in sorted(clusters.collect(), key=lambda row: row[1:])]


def build_segment_mapper(clusters: Iterable[int]) -> SQLTransformer:
    """Build a stage that adds ``segment``, the 1-based position of ``cluster`` in ``clusters``."""
    position = f"array_position(array({', '.join(map(str, clusters))}), cluster)"
    return SQLTransformer(
        statement=f"SELECT *, CAST({position} AS INT) AS segment FROM __THIS__"
    )


def sweep_k(stores: ScaledStores, k_values: Iterable[int]) -> DataFrame:
    """For each k, return every store's segment, that segment's size and the silhouette score."""

    def run_trial(k: int) -> DataFrame:
        result = segment(stores, k)
        silhouette = lit(result.silhouette()).cast("double")
        return result.stores.select(
            "store_id", "segment", silhouette.alias("silhouette")
        )

    k_values = list(k_values)
    trials = run_concurrently(
        stores.rows.sparkSession, *(partial(run_trial, k) for k in k_values)
    )
    segment_size = (
        F.count("*").over(Window.partitionBy("k", "segment")).alias("segment_stores")
    )
    return union_reports("k", dict(zip(k_values, trials, strict=True))).select(
        "k", "store_id", "segment", segment_size, "silhouette"
    )


def place(candidates: DataFrame, model: PipelineModel | None) -> DataFrame:
    """Predict ``cluster`` and ``segment`` per candidate; null unless all features are finite."""
    output_cols = ("cluster", "segment")
    unscored_df = candidates.withColumns(
        {name: lit(None).cast("int") for name in output_cols}
    )
    if model is None:
        return unscored_df
    all_finite = forall(array(*FEATURES), lambda x: F.abs(x) < math.inf).eqNullSafe(
        True
    )
    scored_df = model.transform(candidates.filter(all_finite)).select(
        unscored_df.columns
    )
    return scored_df.union(unscored_df.filter(~all_finite))


def format_for_publication(stores: DataFrame) -> DataFrame:
    """Drop the model's intermediate columns and round features to two decimal places."""
    features = [col(name).cast(MONEY_DECIMAL) for name in FEATURES]
    return stores.select(
        "store_id", "store_name", "city", "region", "format", *features, "segment"
    )


def profile_segments(
    stores: DataFrame, formats: StoreFormats = StoreFormats()
) -> DataFrame:
    """Return each segment's size, feature means and store counts by format."""
    format_cols = zip(formats, FORMAT_COLUMNS, strict=True)
    return stores.groupBy("segment").agg(
        F.count("*").alias("stores"),
        *(avg(name).cast(MONEY_DECIMAL).alias(name) for name in FEATURES),
        *(count_if(col("format") == fmt).alias(name) for fmt, name in format_cols),
    )


def format_counts(stores: DataFrame) -> DataFrame:
    """Count stores by segment and format, and add the total for each format."""
    counts = stores.groupBy("segment", "format").agg(F.count("*").alias("stores"))
    return counts.withColumn(
        "format_stores", F.sum("stores").over(Window.partitionBy("format"))
    )


def scatter_points(published_df: DataFrame) -> DataFrame:
    """Return dashboard scatter plot data: average check against traffic, labelled by segment."""
    label = concat_ws(" ", lit(SEGMENT_LABEL), "segment").alias("segment_label")
    return published_df.select(
        "store_id", "store_name", "avg_check_rub", "receipts_per_day", label
    )


def moves(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Compare each store's daily revenue and segment in a new segmentation against an old one."""

    def select_prefixed(stores: DataFrame, prefix: str) -> DataFrame:
        revenue = daily_revenue().alias(f"{prefix}_daily_rub")
        return stores.select(
            "store_id", revenue, col("segment").alias(f"{prefix}_segment")
        )

    changed = (col("old_segment") != col("new_segment")).alias("moved")
    return (
        select_prefixed(new_df, "new")
        .join(select_prefixed(old_df, "old"), "store_id", "left")
        .select(
            "store_id",
            "old_daily_rub",
            "new_daily_rub",
            "old_segment",
            "new_segment",
            changed,
        )
    )


def _fit_clusters(stores: ScaledStores, k: int, seed: int, attempt: int) -> Transformer:
    """Fit a stage that adds ``cluster``. Skip k-means for a single cluster, where Spark fails."""
    if min(k, stores.distinct_points) == 1:
        return SQLTransformer(statement="SELECT *, 0 AS cluster FROM __THIS__")
    k_means = KMeans(
        k=k, predictionCol="cluster", maxIter=MAX_ITERATIONS, tol=CONVERGENCE_TOLERANCE
    )
    return k_means.setParams(seed=seed + attempt, initSteps=2 + attempt).fit(
        stores.rows
    )
