"""Join cancels and returns to their referenced sales. Only ``feed_df`` may contain duplicates."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tillhouse.functions.clock import (
    SECONDS_PER_HOUR,
    date_of,
    millis_between,
    seconds_between,
)
from tillhouse.functions.metrics import is_cancel, is_return, is_sale
from tillhouse.operators.cleaning import (
    CANCEL_COLUMNS,
    deduplicate_by_arrival,
    fold_cancels,
)
from tillhouse.operators.joins import salted_left_join

# A cashier can cancel a line within five minutes of the sale.
CANCEL_WINDOW_SECONDS = 300


def with_referenced_sale(
    df: DataFrame, operations: DataFrame, *columns: str
) -> DataFrame:
    """Add ``sale_found`` and the given columns of the referenced sale as ``sale_<column>``."""
    sales = operations.filter(is_sale()).select(
        col("event_id").alias("ref_event_id"),
        lit(True).alias("sale_found"),
        *(col(name).alias(f"sale_{name}") for name in columns),
    )
    joined = salted_left_join(df, sales, key="ref_event_id", unique_id="event_id")
    return joined.withColumn("sale_found", col("sale_found").isNotNull())


def join_cancels_to_sales(feed_df: DataFrame) -> DataFrame:
    """Left join deduplicated cancels to their sales and compare receipt line and timing."""
    sale_columns = ("event_ts", "price_paid_kop", "receipt_id", "line_no", "file_hour")
    deduplicated = deduplicate_by_arrival(feed_df, [*sale_columns, *CANCEL_COLUMNS])
    joined = with_referenced_sale(
        deduplicated.filter(is_cancel()), deduplicated, *sale_columns
    )
    same_receipt = col("receipt_id") == col("sale_receipt_id")
    file_lag = seconds_between("sale_file_hour", "file_hour") / SECONDS_PER_HOUR
    return joined.select(
        col("event_id").alias("cancel_event_id"),
        col("event_ts").alias("cancel_ts"),
        "ref_event_id",
        "sale_found",
        col("sale_event_ts").alias("sale_ts"),
        col("sale_price_paid_kop").alias("sale_paid_kop"),
        (same_receipt & (col("line_no") == col("sale_line_no"))).alias("same_line"),
        millis_between("sale_event_ts", "event_ts").alias("delay_ms"),
        file_lag.cast("bigint").alias("file_lag_hours"),
    )


def filter_cancels_in_window(cancels: DataFrame, operations: DataFrame) -> DataFrame:
    """Return the cancels that fall within the cancel window of their sale in ``operations``."""
    joined = with_referenced_sale(
        cancels, operations, "event_ts", "store_id", "price_paid_kop"
    )
    delay_seconds = seconds_between("sale_event_ts", "event_ts")
    return joined.filter(delay_seconds.between(0, CANCEL_WINDOW_SECONDS)).select(
        col("event_id").alias("cancel_event_id"),
        col("ref_event_id").alias("sale_event_id"),
        col("sale_store_id").alias("store_id"),
        col("sale_price_paid_kop").alias("price_paid_kop"),
        millis_between("sale_event_ts", "event_ts").alias("delay_ms"),
    )


def join_returns_to_sales(feed_df: DataFrame) -> DataFrame:
    """Left join deduplicated returns to their original sales."""
    sale_columns = ("event_ts", "receipt_id", "price_paid_kop")
    deduplicated = deduplicate_by_arrival(feed_df, [*sale_columns, *CANCEL_COLUMNS])
    joined = with_referenced_sale(
        deduplicated.filter(is_return()),
        fold_cancels(deduplicated),
        *sale_columns,
        "is_cancelled",
    )
    delay_hours = (
        seconds_between("sale_event_ts", "event_ts").cast("double") / SECONDS_PER_HOUR
    )
    return joined.select(
        col("event_id").alias("return_event_id"),
        date_of("event_ts").alias("return_date"),
        col("price_paid_kop").alias("refund_kop"),
        "ref_event_id",
        "sale_receipt_id",
        date_of("sale_event_ts").alias("sale_date"),
        col("sale_price_paid_kop").alias("sale_paid_kop"),
        col("sale_is_cancelled").alias("sale_cancelled"),
        delay_hours.alias("delay_hours"),
    )
