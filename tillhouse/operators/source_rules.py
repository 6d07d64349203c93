"""Validate the feed against the business rules documented by the till system."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit, when

from tillhouse.functions.clock import seconds_between
from tillhouse.functions.metrics import is_cancel, is_return, is_sale
from tillhouse.operators.cleaning import CANCEL_COLUMNS, deduplicate_by_arrival
from tillhouse.operators.joins import salt
from tillhouse.operators.links import CANCEL_WINDOW_SECONDS, with_referenced_sale
from tillhouse.schemas import BONUS

# Minimum time a cashier takes to cancel a line after the sale.
MIN_CANCEL_SECONDS = 20

_CHECKED_COLUMNS = (
    "event_ts",
    "receipt_id",
    "line_no",
    "product_id",
    "category_id",
    "is_loyalty",
    "payment_method",
    *CANCEL_COLUMNS,
)


def find_violations(raw: DataFrame, products: DataFrame) -> DataFrame:
    """Return one row per operation and violated rule.

    Checks the first-arriving record of each operation, including rows that cleaning would reject.
    """
    operations = deduplicate_by_arrival(raw, _CHECKED_COLUMNS)
    return (
        _line_violations(operations, products)
        .unionByName(_link_violations(operations))
        .unionByName(_mixed_payment_violations(operations))
    )


def _evaluate_rules(df: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    violated_rules = array(
        *(when(is_violated, name) for name, is_violated in rules.items())
    )
    exploded = df.select("event_id", explode(violated_rules).alias("rule_name"))
    return exploded.filter(col("rule_name").isNotNull())


def _line_violations(operations: DataFrame, products: DataFrame) -> DataFrame:
    product_lookup = products.select(
        "product_id",
        col("category_id").alias("listed_category"),
        lit(True).alias("listed"),
    )
    rules = {
        "bonus_without_loyalty": (col("payment_method") == BONUS) & ~col("is_loyalty"),
        "unlisted_product": col("product_id").isNotNull() & col("listed").isNull(),
        "category_mismatch": col("listed_category") != col("category_id"),
    }
    return _evaluate_rules(operations.join(product_lookup, "product_id", "left"), rules)


def _link_violations(operations: DataFrame) -> DataFrame:
    reversals = operations.filter(is_cancel() | is_return())
    joined = with_referenced_sale(
        reversals, operations, "event_ts", "receipt_id", "line_no"
    )
    receipt_mismatch = col("receipt_id") != col("sale_receipt_id")
    line_mismatch = receipt_mismatch | (col("line_no") != col("sale_line_no"))
    delay_seconds = seconds_between("sale_event_ts", "event_ts")
    rules = {
        "cancel_without_sale": is_cancel() & ~col("sale_found"),
        "return_without_sale": is_return() & ~col("sale_found"),
        "cancel_other_line": is_cancel() & line_mismatch,
        "cancel_delay": is_cancel()
        & ~delay_seconds.between(MIN_CANCEL_SECONDS, CANCEL_WINDOW_SECONDS),
    }
    return _evaluate_rules(joined, rules)


def _mixed_payment_violations(operations: DataFrame) -> DataFrame:
    """Flag all sales on receipts with multiple payment methods, salting to handle receipt skew."""
    sales = operations.filter(is_sale()).withColumn("salt", salt("event_id"))
    window = Window.partitionBy("receipt_id")
    is_mixed = F.min("payment_method").over(window) != F.max("payment_method").over(
        window
    )
    mixed_receipt_keys = (
        sales.select("receipt_id", "salt", "payment_method")
        .distinct()
        .withColumn("mixed", is_mixed)
        .filter("mixed")
    )
    mixed_sales = sales.join(mixed_receipt_keys, ["receipt_id", "salt"], "left_semi")
    return mixed_sales.select("event_id", lit("mixed_payment").alias("rule_name"))
