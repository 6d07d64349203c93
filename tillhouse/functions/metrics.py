"""Column expressions defining sales, invalid rows, net revenue and receipt counts."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, when

from tillhouse.functions.clock import clock_hours_between
from tillhouse.schemas import CANCEL, RETURN, SALE


def is_sale() -> Column:
    """Match sale line items."""
    return col("operation_type") == SALE


def is_cancel() -> Column:
    """Match cancellations, where a cashier voids the sale referenced by ``ref_event_id``."""
    return col("operation_type") == CANCEL


def is_return() -> Column:
    """Match returns, which refund the sale referenced by ``ref_event_id`` on a separate receipt."""
    return col("operation_type") == RETURN


def is_live_sale() -> Column:
    """Match silver sales that were not cancelled."""
    return is_sale() & ~col("is_cancelled")


def affects_net_revenue() -> Column:
    """Match silver rows that count toward net revenue."""
    return is_live_sale() | is_return()


def has_negative_price() -> Column:
    """Match rows with an invalid, negative price. Zero is valid and indicates a gift."""
    return col("price_paid_kop") < 0


def late_hours() -> Column:
    """Return a raw row's arrival delay, in clock hours from its event hour to its file hour."""
    return clock_hours_between("event_ts", "file_hour")


def paid_kop(condition: Column) -> Column:
    """Sum the amount paid over rows matching the condition, or return 0 if none match."""
    return F.sum(when(condition, col("price_paid_kop")).otherwise(0))


def sum_net_kop(price_col: str = "price_paid_kop") -> Column:
    """Sum non-cancelled sales minus returns, attributing each return to its own date and store."""
    amount = col(price_col)
    return F.sum(when(is_live_sale(), amount).when(is_return(), -amount).otherwise(0))


def count_live_receipts() -> Column:
    """Count distinct receipts with at least one non-cancelled sale."""
    return count_distinct(when(is_live_sale(), col("receipt_id")))
