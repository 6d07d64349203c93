"""Test histogram-based top-k selection against a full sort of the scores."""

import math
import random

import duckdb
import pyarrow as pa
import pytest

from tests.comparing import assert_same_rows
from tests.llm.corpus import sort_rows, write_input_table, with_conflicting_columns
from tillhouse.llm import plans
from tillhouse.llm.top_k import TilingConfig, top_k
from tillhouse.sources.literals import create_literal_df

VECTOR_SCHEMA = "vec_id long, vector array<long>"


def reference_top_k(queries, candidates, k: int) -> list[tuple]:
    results = []
    for query_id, query in queries:
        scores = sorted(
            (-sum(x * y for x, y in zip(query, vector)), vec_id)
            for vec_id, vector in candidates
            if vec_id != query_id
        )
        ranked = enumerate(scores[:k], 1)
        results += [
            (query_id, rank, vec_id, -score) for rank, (score, vec_id) in ranked
        ]
    return sort_rows(results)


def reference_plan_result(rows) -> list[tuple]:
    vectors = [
        (vec_id, [math.floor(64 * x) for x in vector]) for vec_id, vector in rows
    ]
    return reference_top_k([row for row in vectors if row[0] % 20 == 0], vectors, 20)


def test_top_k_plan_matches_full_sort(spark, medium_data):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{medium_data}/embeddings.parquet").create_view(
            "embeddings"
        )
        expected = pa.table(connection.sql(plans.EXACT_TOP_K_SEARCH_SQL))
    assert_same_rows(plans.exact_top_k_search(spark, medium_data), expected)


def test_skips_invalid_vectors_and_ranks_all_candidates_when_fewer_than_k(
    spark, tmp_path
):
    valid_rows = [
        (0, [0.5, -0.25]),
        (-20, [1.0]),
        (1, [-0.0078125, 2.0]),
        (2, []),
        (3, [0.0, 0.0]),
    ]
    invalid_rows = [
        (20, None),
        (40, [None, 1.0]),
        (60, [math.nan, 1.0]),
        (4, [math.inf, 0.0]),
    ]
    rows = [*valid_rows, *invalid_rows, (None, [1.0, 1.0]), (5, [1e30, 1.0])]
    embeddings_df = create_literal_df(
        spark, rows, "vec_id long, embedding array<float>"
    )
    data_dir = write_input_table(embeddings_df, tmp_path, "embeddings")
    assert sort_rows(
        plans.exact_top_k_search(spark, data_dir)
    ) == reference_plan_result(valid_rows)


@pytest.mark.parametrize(
    ("scale", "bins"), [(1, 4), (10**8 + 1, 4096)], ids=["small", "huge"]
)
def test_handles_ties_and_duplicate_rows_across_tiles(spark, scale, bins):
    rng = random.Random(0)
    rows = [
        (n, [scale * rng.randint(-2, 2) + n % 2 for _ in range(3)]) for n in range(200)
    ]
    rows += [(n, [2 * scale] * 3) for n in range(200, 300)] + rows[:5]
    queries = [*rows[::9], rows[0], (0, [0, 0, 0])]
    queries_df, candidates_df = (
        with_conflicting_columns(
            create_literal_df(spark, vectors, VECTOR_SCHEMA),
            "row",
            "score",
            "tile",
            "low",
        )
        for vectors in (queries, rows)
    )
    actual_df = top_k(
        queries_df, candidates_df, 7, TilingConfig(queries=10, candidates=40, bins=bins)
    )
    assert sort_rows(actual_df) == reference_top_k(queries, rows, 7)


def test_empty_queries_or_candidates_return_no_results(spark):
    vectors_df = create_literal_df(spark, [(1, [1])], VECTOR_SCHEMA)
    empty_df = create_literal_df(spark, [], VECTOR_SCHEMA)
    assert (
        top_k(vectors_df, empty_df, 3).collect()
        == top_k(empty_df, vectors_df, 3).collect()
        == []
    )
