"""K-means with deterministic initialisation, reproducible without a random number generator.

Spark ML does not accept initial centroids, so Lloyd's algorithm is implemented as one aggregation
per iteration. Only the k centroids are collected to the driver, and every iteration starts from
the same checkpointed rows.
"""

from collections.abc import Mapping, Sequence

from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    col,
    count_if,
    floor,
    lit,
    sqrt,
    struct,
)

from tillhouse.ml.segments import (
    DEFAULT_SEGMENTS,
    FEATURES,
    ScaledStores,
    clusters_by_revenue,
    daily_revenue,
    build_segment_mapper,
)
from tillhouse.operators.ranking import with_row_number
from tillhouse.sources.literals import create_literal_df

RESULT_SCHEMA = "store_id bigint, segment int, distance double, rounds int"


def segment_from_revenue_bands(
    stores: ScaledStores, k: int = DEFAULT_SEGMENTS, max_iter: int = 100
) -> DataFrame:
    """Run k-means from ``k`` quantile bands of daily revenue until the assignments converge.

    Returns each store's segment, its distance to the final centroid, and the iteration count.
    """
    if stores.count == 0:
        return create_literal_df(stores.rows.sparkSession, [], RESULT_SCHEMA)
    points = stores.rows.withColumn("point", vector_to_array(col("features")))
    band = floor((col("place") - 1) * k / stores.count).cast("int")
    assigned = with_row_number(points, "place", daily_revenue(), "store_id").withColumn(
        "cluster", band
    )
    centroids, _ = _compute_centroids(assigned.withColumn("previous", col("cluster")))

    for iteration in range(1, max_iter + 1):
        nearest = _nearest_centroid(centroids)
        reassigned = assigned.select(
            "point", col("cluster").alias("previous"), nearest.alias("to")
        )
        new_centroids, num_changed = _compute_centroids(
            reassigned.select("point", "previous", "to.cluster")
        )
        assigned = points.withColumn("to", nearest).select("*", "to.*")
        if num_changed == 0:
            break
        centroids |= new_centroids

    segmented = build_segment_mapper(clusters_by_revenue(assigned)).transform(assigned)
    distance = sqrt("squared_distance").alias("distance")
    return segmented.select(
        "store_id", "segment", distance, lit(iteration).alias("rounds")
    )


def _compute_centroids(assigned: DataFrame) -> tuple[dict[int, list[float]], int]:
    """Return the centroid of each non-empty cluster and the number of reassigned stores."""
    centroid = array(*(avg(col("point")[axis]) for axis in range(len(FEATURES))))
    num_changed = count_if(col("cluster") != col("previous"))
    clusters = (
        assigned.groupBy("cluster")
        .agg(centroid.alias("mean"), num_changed.alias("moves"))
        .collect()
    )
    return {row.cluster: row.mean for row in clusters}, sum(
        row.moves for row in clusters
    )


def _nearest_centroid(centroids: Mapping[int, Sequence[float]]) -> Column:
    """Return the nearest centroid's ``squared_distance`` and ``cluster`` (lowest id on ties)."""

    def build_candidate(cluster: int) -> Column:
        diffs = [
            col("point")[axis] - value for axis, value in enumerate(centroids[cluster])
        ]
        squared_distance = sum(diff * diff for diff in diffs)
        return struct(
            squared_distance.alias("squared_distance"), lit(cluster).alias("cluster")
        )

    return array_min(array(*map(build_candidate, centroids)))
