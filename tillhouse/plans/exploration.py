"""Exploratory analysis of the raw feed, before any cleaning."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators import exploration
from tillhouse.plans.inputs import open_inputs
from tillhouse.plans.shared_sql import mean_rub, to_rub
from tillhouse.plans.workspace import Workspace

_SOLD = "(SELECT * FROM till_operations WHERE operation_type = 'SALE' AND price_paid_kop >= 0)"
_REVENUE = to_rub("sum(price_paid_kop)")
_LINE_AMOUNTS = """price_paid_kop / 100 AS price_rub,
       (price_regular_kop - price_paid_kop) / 100 AS discount_rub"""


def sold_line_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sale line with its price and discount in roubles and its hour of day."""
    unused_columns = (
        "event_id",
        "line_no",
        "product_id",
        "customer_id",
        "ref_event_id",
        "file_hour",
    )
    return exploration.get_sale_lines(open_inputs(spark, data_dir).raw).drop(
        *unused_columns
    )


SOLD_LINE_AMOUNTS_SQL = f"""
SELECT event_ts, receipt_id, store_id, category_id, is_loyalty, operation_type, quantity,
       price_regular_kop, price_paid_kop, payment_method, {_LINE_AMOUNTS},
       CAST(hour(event_ts) AS INTEGER) AS hour
FROM {_SOLD}
"""


def top_stores_by_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five stores with the highest raw sales."""
    return exploration.top_stores(open_inputs(spark, data_dir).raw)


TOP_STORES_BY_REVENUE_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY sum(price_paid_kop) DESC, store_id) AS INTEGER) AS rank,
       store_id, {_REVENUE} AS revenue_rub
FROM till_operations WHERE operation_type = 'SALE' GROUP BY store_id QUALIFY rank <= 5
"""


def top_priced_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most expensive sale lines."""
    return exploration.top_lines(open_inputs(spark, data_dir).raw)


TOP_PRICED_LINES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY price_paid_kop DESC, event_id, file_hour) AS INTEGER)
           AS rank,
       event_id, receipt_id, quantity, {_LINE_AMOUNTS}
FROM {_SOLD} QUALIFY rank <= 5
"""


def sales_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate line count, receipt count and revenue by hour of day."""
    return exploration.sales_by(open_inputs(spark, data_dir).raw, "hour")


SALES_BY_HOUR_SQL = f"""
SELECT CAST(hour(event_ts) AS INTEGER) AS hour, count(*) AS line_count,
       count(DISTINCT receipt_id) AS receipts, {_REVENUE} AS revenue_rub
FROM {_SOLD} GROUP BY ALL
"""


def revenue_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write raw sales and average check by region to a result table and read it back."""
    inputs = open_inputs(spark, data_dir)
    results = Workspace(spark).results
    results.replace("revenue_by_region", exploration.regions(inputs.raw, inputs.stores))
    return results.read("revenue_by_region")


REVENUE_BY_REGION_SQL = f"""
SELECT region, count(DISTINCT receipt_id) AS receipts, {_REVENUE} AS revenue_rub,
       {mean_rub("sum(price_paid_kop)", "count(DISTINCT receipt_id)")} AS avg_check_rub
FROM {_SOLD} JOIN stores USING (store_id) GROUP BY region
"""


def payment_method_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank payment methods by revenue, with their line and receipt counts."""
    return exploration.rank_payment_methods(open_inputs(spark, data_dir).raw)


PAYMENT_METHOD_SUMMARY_SQL = f"""
SELECT payment_method, count(*) AS line_count, count(DISTINCT receipt_id) AS receipts,
       {_REVENUE} AS revenue_rub,
       CAST(row_number() OVER (ORDER BY sum(price_paid_kop) DESC, payment_method) AS INTEGER)
           AS rank
FROM {_SOLD} GROUP BY payment_method
"""


def revenue_by_category_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate raw sales by product category group."""
    inputs = open_inputs(spark, data_dir)
    return exploration.category_groups(inputs.raw, inputs.table("categories"))


REVENUE_BY_CATEGORY_GROUP_SQL = f"""
SELECT group_name, {_REVENUE} AS revenue_rub
FROM {_SOLD} JOIN categories USING (category_id) GROUP BY group_name
"""


def loyalty_discount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average line price and discount for loyalty members and non-members."""
    return exploration.loyalty_discounts(open_inputs(spark, data_dir).raw)


LOYALTY_DISCOUNT_SQL = f"""
SELECT is_loyalty, count(*) AS line_count, avg(price_paid_kop / 100) AS avg_price_rub,
       avg(100 * (price_regular_kop - price_paid_kop) / nullif(price_regular_kop, 0))
           AS avg_discount_pct
FROM {_SOLD} GROUP BY is_loyalty
"""


def user_function_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply an example Python UDF that multiplies each operation's quantity by ten."""

    def multiply_by_ten(quantity: int | None) -> int | None:
        return None if quantity is None else quantity * 10

    df = open_inputs(spark, data_dir).raw.select("event_id", "file_hour", "quantity")
    return exploration.with_udf_column(
        df, "quantity_x10", multiply_by_ten, "bigint", "quantity"
    )


USER_FUNCTION_COLUMN_SQL = """
SELECT event_id, file_hour, quantity, CAST(quantity AS BIGINT) * 10 AS quantity_x10
FROM till_operations
"""
