"""Schema definitions and source system codes.

Monetary amounts are integer kopecks (``_kop``) until a report converts them to roubles (``_rub``).
Business timestamps are timezone-naive head-office local time, so results do not depend on the
session time zone.
"""

from typing import NamedTuple

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

# Operation type and payment method codes, exactly as the source systems send them.
SALE, CANCEL, RETURN = "SALE", "CANCEL", "RETURN"
CASH, BONUS = "CASH", "BONUS"


class StoreFormats(NamedTuple):
    """Labels for the three store formats in the store dimension."""

    hypermarket: str = "hypermarket"
    supermarket: str = "supermarket"
    convenience: str = "convenience"


def build_schema(base: StructType | None = None, /, **columns: DataType) -> StructType:
    """Build a schema of nullable columns, appended to the fields of ``base`` if given."""
    new_fields = [StructField(name, data_type) for name, data_type in columns.items()]
    return StructType([*(base or []), *new_fields])


TILL_FILE = build_schema(
    event_id=LongType(),
    event_ts=TimestampNTZType(),
    receipt_id=LongType(),
    line_no=IntegerType(),
    store_id=LongType(),
    product_id=LongType(),
    category_id=LongType(),
    customer_id=LongType(),
    is_loyalty=BooleanType(),
    operation_type=StringType(),
    quantity=IntegerType(),
    price_regular_kop=LongType(),
    price_paid_kop=LongType(),
    payment_method=StringType(),
    ref_event_id=LongType(),
)
SOURCE_COLUMNS = tuple(TILL_FILE.names)

# Sort key that preserves a source file's line order, regardless of how many tasks read it.
LINE_POSITION = build_schema(part=StringType(), block=LongType(), line=LongType())

FEED = build_schema(TILL_FILE, file_hour=TimestampNTZType())
BRONZE = build_schema(
    FEED,
    source_file=StringType(),
    line_position=LINE_POSITION,
    loaded_at=TimestampType(),
)
SILVER = build_schema(TILL_FILE, is_cancelled=BooleanType(), event_date=DateType())
CANCEL_LEDGER = build_schema(
    event_id=LongType(), is_cancelled=BooleanType(), id_bucket=IntegerType()
)

STORES = build_schema(
    store_id=LongType(),
    store_name=StringType(),
    city=StringType(),
    region=StringType(),
    format=StringType(),
    open_date=DateType(),
)
CATEGORIES = build_schema(
    category_id=LongType(), category_name=StringType(), group_name=StringType()
)
PRODUCTS = build_schema(
    product_id=LongType(),
    product_name=StringType(),
    category_id=LongType(),
    base_price_kop=LongType(),
)
DIMENSIONS = {"stores": STORES, "categories": CATEGORIES, "products": PRODUCTS}

TILL_LINES = build_schema(
    line_id=LongType(),
    source_file=StringType(),
    delivery=IntegerType(),
    line_text=StringType(),
)
DIMENSION_LINES = build_schema(
    line_id=LongType(), source_file=StringType(), line_text=StringType()
)
STORE_TARGETS = build_schema(store_id=LongType(), plan_rub=DoubleType())
STORE_SCENARIOS = build_schema(
    scenario_id=LongType(),
    receipts_per_day=DoubleType(),
    avg_check_rub=DoubleType(),
    items_per_receipt=DoubleType(),
    cash_share_pct=DoubleType(),
)


def source_schema(*column_names: str) -> StructType:
    """Return the till file schema projected to the given columns."""
    return StructType([TILL_FILE[name] for name in column_names])
