"""Test that approximate distinct counts and quantiles stay within their stated error bounds."""

import numpy as np
import pandas as pd
import pytest

from tests.comparing import run_duckdb_query
from tests.odd_data import write_edge_case_tables
from tillhouse.operators.estimates import QUANTILES
from tillhouse.plans import marts
from tillhouse.plans.shared_sql import ACTIVE_SALES_CTE


@pytest.fixture(params=["sample", "odd"])
def data_dir(request, medium_data, tmp_path):
    return (
        medium_data if request.param == "sample" else write_edge_case_tables(tmp_path)
    )


def live_sales_by(data_dir, *group_columns):
    sales = run_duckdb_query(
        f"WITH {ACTIVE_SALES_CTE} FROM live_sales", data_dir
    ).to_pandas()
    return {
        tuple(None if pd.isna(part) else part for part in key): group
        for key, group in sales.groupby(list(group_columns), dropna=False)
    }


def test_distinct_counts_are_within_five_percent(spark, data_dir):
    groups = live_sales_by(data_dir, "region", "event_date")
    groups |= {
        (*key, None): sales for key, sales in live_sales_by(data_dir, "region").items()
    }
    estimates = marts.approx_daily_receipts(spark, data_dir).collect()
    assert len(estimates) == len(groups)
    for row in estimates:
        sales = groups[row.region, row.event_date]
        assert row.line_count == len(sales)
        exact_counts = sales.receipt_id.nunique(), sales.customer_id.nunique()
        assert (row.receipts, row.customers) == pytest.approx(exact_counts, rel=0.05)


def test_quantiles_are_actual_receipt_totals_within_rank_error(spark, data_dir):
    groups = live_sales_by(data_dir, "region", "format")
    estimates = marts.approx_check_quantiles(spark, data_dir).collect()
    assert len(estimates) == len(groups)
    for row in estimates:
        amounts = np.sort(
            groups[row.region, row.format].groupby("receipt_id").price_paid_kop.sum()
        )
        assert row.receipts == len(amounts)
        for column, quantile in QUANTILES.items():
            ranks = np.flatnonzero(amounts == int(row[column] * 100)) + 1
            assert (
                abs(ranks - quantile * len(amounts)).min() <= 0.005 * len(amounts) + 1
            )
