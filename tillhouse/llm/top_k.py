"""Exact top-k inner product search using distributed histogram selection.

Queries and candidates are hash-partitioned into blocks. Each pair of blocks is one *tile* of the
score matrix, which is computed within a task and never shuffled. For each query, the search tracks
a range that contains its k-th best score. Each pass sums the tiles' histograms of that range and
narrows it to one bin. Once it is a single value, a final pass emits the higher scores and the ties.

Vectors are integers, so every pass computes identical scores, even after a task is retried.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    ceil,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    expr,
    floor,
    greatest,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
)

from tillhouse.llm.batches import (
    Batches,
    Columns,
    repartition_and_sort,
    map_batches,
    enumerate_runs,
    run_bounds,
    iter_groups,
)
from tillhouse.llm.stages import checkpoint_and_free_shuffles

# Below this squared norm, scores and their differences fit in a long.
MAX_SQUARED_NORM = 2.0**61
_MAX_SCORES_PER_BATCH = 1 << 19

# Per-query state: the k-th best score is between ``low`` and ``high`` inclusive, and ``wanted``
# is the number of results still needed from that range.
_STATE_COLUMNS = ("low", "high", "wanted")


@dataclass(frozen=True)
class TilingConfig:
    """Target tile dimensions and the number of histogram bins. None of these affects the result."""

    queries: int = 2048
    candidates: int = 8192
    bins: int = 256


def quantize(vector: Column, scale: float) -> Column:
    """Map each component ``x`` to ``floor(scale * x)``, or null if non-finite or too large."""

    def quantize_component(x: Column) -> Column:
        scaled = x.cast("double") * scale
        return when(F.abs(scaled) < MAX_SQUARED_NORM, floor(scaled))

    return transform(vector, quantize_component)


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    tiling: TilingConfig = TilingConfig(),
) -> DataFrame:
    """Return each query's top ``k`` candidates as ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both inputs have ``vec_id`` and an integer array ``vector``. Ranks start at 1, ties are broken
    by the smaller id, and a candidate with the query's own id is excluded. A row is ignored if its
    id, its vector or a component is null, or if its squared norm reaches ``MAX_SQUARED_NORM``.
    Shorter vectors are zero-padded. Duplicate candidates are ranked separately, and duplicate
    queries each get their own results.
    """
    queries, query_blocks, _ = _prepare_blocks(queries, tiling.queries)
    candidates, candidate_blocks, max_squared_norm = _prepare_blocks(
        candidates, tiling.candidates
    )

    def run_pass(state: DataFrame, func: Callable, schema: str) -> DataFrame:
        return _map_tiles(
            state, query_blocks, candidates, candidate_blocks, func, schema
        )

    # By Cauchy-Schwarz, no score exceeds the product of the norms.
    bound = ceil(sqrt(col("squared_norm") * max_squared_norm) * (1 + 1e-9))
    state = queries.withColumns(
        {"low": -bound, "high": bound, "wanted": lit(k).cast("long")}
    )
    while not (unresolved := state.filter("low < high")).isEmpty():
        histograms = run_pass(
            unresolved,
            lambda *tile: _histograms(*tile, tiling.bins),
            "row long, bin long, n long",
        )
        state = checkpoint_and_free_shuffles(
            _narrow_score_ranges(state, histograms, tiling.bins)
        )

    top_scores = run_pass(
        state, _select_top_scores, "row long, query_id long, vec_id long, score long"
    )
    rank = row_number().over(Window.partitionBy("row").orderBy(desc("score"), "vec_id"))
    return top_scores.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def _prepare_blocks(
    vectors: DataFrame, block_rows: int
) -> tuple[DataFrame, int, float]:
    """Return the valid rows with stable row ids, the block count and the maximum squared norm."""
    vector = col("vector").cast("array<long>")
    squared_norm = aggregate(
        vector.cast("array<double>"), lit(0.0), lambda acc, x: acc + x * x
    )
    valid_vectors = vectors.select(
        col("vec_id").cast("long"),
        vector.alias("vector"),
        squared_norm.alias("squared_norm"),
    ).filter(col("vec_id").isNotNull() & (col("squared_norm") < MAX_SQUARED_NORM))
    rows = checkpoint_and_free_shuffles(
        valid_vectors.withColumn("row", monotonically_increasing_id())
    )
    count, max_squared_norm = rows.agg(F.count("*"), F.max("squared_norm")).first()
    return rows, max(1, math.ceil(count / block_rows)), max_squared_norm or 0.0


def _map_tiles(
    state: DataFrame,
    query_blocks: int,
    candidates: DataFrame,
    candidate_blocks: int,
    func: Callable[[pa.Table, np.ndarray, np.ndarray], Columns],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each batch of a tile's queries, the sorted candidate ids and the scores."""

    def assign_block(num_blocks: int) -> Column:
        return pmod(xxhash64("row"), lit(num_blocks))

    row_start = assign_block(query_blocks) * candidate_blocks
    row_of_tiles = sequence(row_start, row_start + candidate_blocks - 1)
    last_tile = lit(query_blocks * candidate_blocks - 1)
    column_of_tiles = sequence(
        assign_block(candidate_blocks), last_tile, lit(candidate_blocks)
    )
    query_rows = state.select(
        explode(row_of_tiles).alias("tile"), "vec_id", "vector", "row", *_STATE_COLUMNS
    )
    candidate_rows = candidates.select(
        explode(column_of_tiles).alias("tile"), "vec_id", "vector"
    )

    def score_tiles(batches: Batches) -> Iterator[Columns]:
        for tile in iter_groups(batches, "tile"):
            tile_queries = tile.filter(tile["row"].is_valid())
            tile_candidates = tile.filter(tile["row"].is_null()).sort_by("vec_id")
            if not tile_candidates.num_rows:
                continue
            width = pc.max(pc.list_value_length(tile["vector"])).as_py()
            left, right = _to_matrix(tile_queries["vector"], width), _to_matrix(
                tile_candidates["vector"], width
            )
            # Multiplying doubles is much faster, and exact as long as no sum can exceed 2**53.
            if (
                math.prod(int(np.abs(m).max(initial=0)) for m in (left, right)) * width
                < 2**53
            ):
                left, right = left.astype(np.float64), right.astype(np.float64)
            ids = tile_candidates["vec_id"].to_numpy()
            batch_size = 1 + _MAX_SCORES_PER_BATCH // tile_candidates.num_rows
            for start in range(0, tile_queries.num_rows, batch_size):
                scores = (left[start : start + batch_size] @ right.T).astype(np.int64)
                yield func(tile_queries[start : start + batch_size], ids, scores)

    tiles = query_rows.unionByName(candidate_rows, allowMissingColumns=True)
    return map_batches(repartition_and_sort(tiles, "tile"), score_tiles, schema)


def _to_matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(vectors), width), np.int64)
    matrix[np.arange(width) < lengths[:, None]] = pc.list_flatten(vectors).to_numpy()
    return matrix


def _histograms(
    asked: pa.Table, ids: np.ndarray, scores: np.ndarray, bins: int
) -> Columns:
    """Build a histogram of the scores in each query's range; bin 0 holds the highest.

    Later bins are omitted once a tile's cumulative count reaches ``wanted``, because they cannot
    contain the k-th best score.
    """
    low, high, num_needed = (asked[name].to_numpy()[:, None] for name in _STATE_COLUMNS)
    is_excluded = (
        (scores < low) | (scores > high) | (ids == asked["vec_id"].to_numpy()[:, None])
    )
    score_bins = (high - scores) // ((high - low) // bins + 1)
    score_bins[is_excluded] = bins
    score_bins += np.arange(len(scores))[:, None] * (bins + 1)
    counts = np.bincount(score_bins.ravel(), minlength=len(scores) * (bins + 1))
    counts = counts.reshape(-1, bins + 1)[:, :bins]
    query_idx, bin_idx = np.nonzero(
        (counts > 0) & (counts.cumsum(axis=1) - counts < num_needed)
    )
    return asked["row"].to_numpy()[query_idx], bin_idx, counts[query_idx, bin_idx]


def _narrow_score_ranges(
    state: DataFrame, histograms: DataFrame, bins: int
) -> DataFrame:
    """Narrow each range to the bin of the k-th best score, or the lowest if fewer than k exist."""
    totals = histograms.groupBy("row", "bin").agg(F.sum("n").alias("n"))
    num_higher = F.sum("n").over(Window.partitionBy("row").orderBy("bin")) - col("n")
    cumulative_counts = totals.select(
        "row", struct("bin", num_higher.alias("better")).alias("step")
    )
    # The collected list is bounded: at most ``bins`` entries per query.
    cumulative_histograms = cumulative_counts.groupBy("row").agg(
        collect_list("step").alias("steps")
    )
    kth_bin = array_max(
        F.filter("steps", lambda entry: entry["better"] < col("wanted"))
    )

    bin_width = expr(f"(high - low) DIV {bins} + 1")
    new_high = col("high") - coalesce("step.bin", lit(0)) * bin_width
    state_updates = {
        "low": greatest("low", new_high - bin_width + 1),
        "high": new_high,
        "wanted": col("wanted") - coalesce("step.better", lit(0)),
    }
    state_with_bin = state.join(cumulative_histograms, "row", "left").withColumn(
        "step", kth_bin
    )
    return state_with_bin.withColumns(state_updates).drop("steps", "step")


def _select_top_scores(asked: pa.Table, ids: np.ndarray, scores: np.ndarray) -> Columns:
    """Return the tile's scores above each query's k-th best, plus up to ``wanted`` ties."""
    kth_scores, num_needed, query_ids = (
        asked[name].to_numpy() for name in ("low", "wanted", "vec_id")
    )
    query_idx, candidate_idx = np.nonzero(
        (scores >= kth_scores[:, None]) & (ids != query_ids[:, None])
    )
    top_scores = scores[query_idx, candidate_idx]
    is_selected = top_scores > kth_scores[query_idx]
    tied = query_idx[~is_selected]
    is_selected[~is_selected] = (
        enumerate_runs(np.diff(run_bounds(tied)))[1] < num_needed[tied]
    )
    query_idx = query_idx[is_selected]
    candidate_idx = candidate_idx[is_selected]
    return (
        asked["row"].to_numpy()[query_idx],
        query_ids[query_idx],
        ids[candidate_idx],
        top_scores[is_selected],
    )
