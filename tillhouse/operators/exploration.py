"""Exploratory analysis of the uncleaned raw feed. Duplicate and cancelled sales are included."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_distinct, desc, hour, udf
from pyspark.sql.types import DataType

from tillhouse.functions.metrics import has_negative_price, is_sale
from tillhouse.functions.money import (
    to_float_roubles,
    mean_roubles,
    percent,
    to_roubles,
)
from tillhouse.operators.joins import join_stores
from tillhouse.operators.ranking import with_row_number, top_n


def get_sale_lines(raw: DataFrame) -> DataFrame:
    """Return sales with a non-negative price, adding ``price_rub``, ``discount_rub``, ``hour``."""
    return raw.filter(is_sale() & ~has_negative_price()).withColumns(
        {
            "price_rub": to_float_roubles(col("price_paid_kop")),
            "discount_rub": to_float_roubles(_discount_kop()),
            "hour": hour("event_ts"),
        }
    )


def top_stores(raw: DataFrame, limit: int = 5) -> DataFrame:
    """Return the top stores by revenue, summing all sale rows without validation."""
    totals = raw.filter(is_sale()).groupBy("store_id").agg(_revenue())
    ranked = top_n(totals, limit, desc("revenue_rub"), "store_id")
    return ranked.select("rank", "store_id", "revenue_rub")


def top_lines(raw: DataFrame, limit: int = 5) -> DataFrame:
    """Return the sale lines with the highest price paid."""
    ranked = top_n(
        get_sale_lines(raw), limit, desc("price_paid_kop"), "event_id", "file_hour"
    )
    return ranked.select(
        "rank", "event_id", "receipt_id", "quantity", "price_rub", "discount_rub"
    )


def sales_by(raw: DataFrame, group_col: str) -> DataFrame:
    """Return the sale line count, receipt count and revenue for each value of ``group_col``."""
    return (
        get_sale_lines(raw)
        .groupBy(group_col)
        .agg(
            count("*").alias("line_count"),
            _receipt_count().alias("receipts"),
            _revenue(),
        )
    )


def rank_payment_methods(raw: DataFrame) -> DataFrame:
    """Rank payment methods by revenue."""
    totals = sales_by(raw, "payment_method")
    return with_row_number(totals, "rank", desc("revenue_rub"), "payment_method")


def regions(raw: DataFrame, stores: DataFrame) -> DataFrame:
    """Return the receipt count, revenue and average check by region."""
    return (
        join_stores(get_sale_lines(raw), stores, "region")
        .groupBy("region")
        .agg(
            _receipt_count().alias("receipts"),
            _revenue(),
            mean_roubles(F.sum("price_paid_kop"), _receipt_count()).alias(
                "avg_check_rub"
            ),
        )
    )


def category_groups(raw: DataFrame, categories: DataFrame) -> DataFrame:
    """Return revenue by category group, pre-aggregating by category before the dimension join."""
    paid = F.sum("price_paid_kop").alias("price_paid_kop")
    by_category = get_sale_lines(raw).groupBy("category_id").agg(paid)
    return (
        by_category.join(categories, "category_id")
        .groupBy("group_name")
        .agg(_revenue())
    )


def loyalty_discounts(raw: DataFrame) -> DataFrame:
    """Return the mean line price and discount for loyalty members and non-members."""
    return (
        get_sale_lines(raw)
        .groupBy("is_loyalty")
        .agg(
            count("*").alias("line_count"),
            to_float_roubles(avg("price_paid_kop")).alias("avg_price_rub"),
            avg(percent(_discount_kop(), col("price_regular_kop"))).alias(
                "avg_discount_pct"
            ),
        )
    )


def with_udf_column(
    df: DataFrame,
    output_col: str,
    func: Callable,
    return_type: DataType | str,
    *input_cols: str
) -> DataFrame:
    """Add a column by applying ``func`` to ``input_cols`` as a scalar Python UDF.

    Values are sent to Python in Arrow batches. Prefer a built-in expression where one exists.
    """
    return df.withColumn(output_col, udf(func, return_type, useArrow=True)(*input_cols))


def _discount_kop() -> Column:
    return col("price_regular_kop") - col("price_paid_kop")


def _revenue() -> Column:
    return to_roubles(F.sum("price_paid_kop")).alias("revenue_rub")


def _receipt_count() -> Column:
    return count_distinct("receipt_id")
