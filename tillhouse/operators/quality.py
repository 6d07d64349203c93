"""Data quality checks and queries for the rows that fail them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import assert_true, col, count, count_if, when, zeroifnull

from tillhouse.functions.bitmaps import id_block, count_distinct_ids
from tillhouse.functions.metrics import has_negative_price, is_cancel
from tillhouse.operators.cleaning import with_defect_flags

PRICE_RULE = "price_paid_kop >= 0"


class DataQualityError(RuntimeError):
    """Raised when the data violates a mandatory quality rule."""


def get_rejected_rows(raw: DataFrame, stores: DataFrame) -> DataFrame:
    """Return the raw rows rejected by cleaning, with a flag column for each defect."""
    return with_defect_flags(raw, stores).filter(~col("is_valid")).drop("is_valid")


def get_unknown_store_rows(raw: DataFrame, stores: DataFrame) -> DataFrame:
    """Return the raw rows with no match in the store dimension."""
    return raw.join(stores, "store_id", "left_anti").select(raw.columns)


def check_prices(raw: DataFrame) -> None:
    """Raise ``DataQualityError`` if any price is negative. Stops at the first violation."""
    violation = raw.filter(has_negative_price()).select("event_id").first()
    if violation is not None:
        raise DataQualityError(
            f"operation {violation.event_id} breaks the rule {PRICE_RULE}"
        )


def with_price_assertion(raw: DataFrame) -> DataFrame:
    """Add a lazy assertion that fails any action reading a negative price, with no extra scan.

    The assertion is a filter because the optimizer would prune an unused column.
    """
    is_valid_price = ~has_negative_price().eqNullSafe(True)
    return raw.filter(
        assert_true(is_valid_price, f"a row breaks the rule {PRICE_RULE}").isNull()
    )


def price_report(raw: DataFrame) -> DataFrame:
    """Report the price check result for each hourly file, without raising on violations."""
    violation_count = count_if(has_negative_price())
    return raw.groupBy("file_hour").agg(
        count("*").alias("row_count"),
        violation_count.alias("violations"),
        F.min(when(has_negative_price(), col("event_id"))).alias("first_bad_event_id"),
        (violation_count == 0).alias("passed"),
    )


def acceptance_checks(silver: DataFrame) -> DataFrame:
    """Return one row with five silver table counts and four pass/fail checks derived from them."""
    count_exprs = {
        "row_count": count("*"),
        "unique_events": count_distinct_ids("event_id"),
        "cancel_rows": count_if(is_cancel()),
        "cancelled_sales": count_if("is_cancelled"),
        "broken_rows": count_if(has_negative_price() | col("product_id").isNull()),
    }
    block_counts = silver.groupBy(id_block("event_id")).agg(
        *(expr.alias(name) for name, expr in count_exprs.items())
    )
    counts = block_counts.agg(
        *(zeroifnull(F.sum(name)).alias(name) for name in count_exprs)
    )
    return counts.withColumns(
        {
            "no_duplicates": col("row_count") == col("unique_events"),
            "no_cancel_rows": col("cancel_rows") == 0,
            "cancels_applied": col("cancelled_sales") > 0,
            "no_broken_rows": col("broken_rows") == 0,
        }
    )
