"""Tests that each plan with an equivalent SQL query matches DuckDB on the same tables."""

from functools import partial

import pytest

from tests.building import write_tables
from tests.comparing import assert_same_rows, run_duckdb_query
from tests.odd_data import write_edge_case_tables
from tillhouse.plans.catalogue import PLANS, get_equivalent_sql
from tillhouse.session import run_concurrently


@pytest.fixture(scope="module")
def data_dirs(small_data, tmp_path_factory):
    edge_case_dir = tmp_path_factory.mktemp("odd")
    empty_dir = tmp_path_factory.mktemp("empty")
    return small_data, write_edge_case_tables(edge_case_dir), write_tables(empty_dir)


@pytest.mark.parametrize("name", [name for name in PLANS if get_equivalent_sql(name)])
def test_plan_matches_duckdb_on_sample_edge_case_and_empty_tables(
    spark, data_dirs, name
):
    def assert_matches_duckdb(data_dir):
        expected = run_duckdb_query(get_equivalent_sql(name), data_dir)
        try:
            assert_same_rows(PLANS[name](spark, data_dir), expected)
        except Exception as exc:
            exc.add_note(f"on the tables in {data_dir}")
            raise

    # Runs that share catalog table names must execute sequentially.
    batches = zip(data_dirs) if name == "catalog_layer_tables" else [data_dirs]
    for batch in batches:
        run_concurrently(
            spark, *(partial(assert_matches_duckdb, data_dir) for data_dir in batch)
        )
