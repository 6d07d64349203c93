"""Raw-to-silver cleaning: drop invalid rows, deduplicate operations and apply cancellations."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    bit_or,
    bitwise_not,
    col,
    explode,
    lit,
    min_by,
    struct,
    when,
    zeroifnull,
)

from tillhouse.functions.bitmaps import id_block, id_bitmap_agg
from tillhouse.functions.clock import date_of, timestamp_ntz_lit
from tillhouse.functions.metrics import has_negative_price, is_cancel
from tillhouse.schemas import SOURCE_COLUMNS

DEFECT_FLAGS = ("negative_price", "no_product", "unknown_store")

# A valid row has no nulls in these columns, and has a known ``store_id``.
REQUIRED_COLUMNS = (
    "event_id",
    "event_ts",
    "operation_type",
    "product_id",
    "price_paid_kop",
)

# The columns needed to clean a feed and aggregate it by time, store and operation type.
CORE_COLUMNS = (*REQUIRED_COLUMNS, "store_id", "ref_event_id", "file_hour")

# The columns needed to identify cancelled operations.
CANCEL_COLUMNS = ("operation_type", "ref_event_id")


def has_valid_fields() -> Column:
    """Check that a raw row has all required fields and no negative price."""
    is_valid = ~has_negative_price()
    for name in REQUIRED_COLUMNS:
        is_valid &= col(name).isNotNull()
    return is_valid


def filter_valid_rows(raw: DataFrame, stores: DataFrame) -> DataFrame:
    """Keep rows with valid fields and a known store. The rules also apply to cancellations."""
    return (
        raw.filter(has_valid_fields())
        .join(stores, "store_id", "left_semi")
        .select(raw.columns)
    )


def with_defect_flags(raw: DataFrame, stores: DataFrame) -> DataFrame:
    """Add the three ``DEFECT_FLAGS`` columns and ``is_valid`` to every row. None is ever null."""
    known_stores = stores.select("store_id", lit(True).alias("listed"))
    unknown_store = col("listed").isNull()
    return raw.join(known_stores, "store_id", "left").select(
        *raw.columns,
        has_negative_price().eqNullSafe(True).alias("negative_price"),
        col("product_id").isNull().alias("no_product"),
        unknown_store.alias("unknown_store"),
        (has_valid_fields() & ~unknown_store).alias("is_valid"),
    )


def deduplicate_by_arrival(
    df: DataFrame, columns: Sequence[str] = SOURCE_COLUMNS, key: str = "event_id"
) -> DataFrame:
    """Return the key and ``columns`` of the first row to arrive for each non-null key.

    Arrival order is file hour, then line position, using whichever columns are present. Partial
    aggregation reduces duplicates before the shuffle, even for hot keys. The columns are packed
    into one struct so that all consumers of the result share a single scan and shuffle. Pass only
    the columns you need, since the optimizer cannot prune them.
    """
    order_cols = [name for name in ("file_hour", "line_position") if name in df.columns]
    arrival_order = struct(*order_cols) if len(order_cols) > 1 else col(order_cols[0])
    payload = struct(*(name for name in dict.fromkeys(columns) if name != key))
    return (
        df.filter(col(key).isNotNull())
        .groupBy(key)
        .agg(min_by(payload, arrival_order).alias("first"))
        .select(key, "first.*")
    )


def clean_rows(
    raw: DataFrame, stores: DataFrame, columns: Sequence[str] = SOURCE_COLUMNS
) -> DataFrame:
    """Return the id and ``columns`` of each operation's first valid row, cancellations included."""
    return deduplicate_by_arrival(filter_valid_rows(raw, stores), columns)


def prune_merged_files(
    raw: DataFrame, stores: DataFrame, stored_df: DataFrame
) -> DataFrame:
    """Keep only cancellations from files whose other valid rows are all in ``stored_df``.

    Merging the result is equivalent to merging the whole feed. All valid duplicates are kept for
    any id that is not yet stored or that is also a cancellation's own id, since the first
    occurrence determines whether it is a cancellation. Only ids are shuffled to find the files.
    """
    block = id_block("event_id").alias("block")
    bitmap = id_bitmap_agg("event_id")
    incoming = filter_valid_rows(raw, stores).groupBy(
        block, "file_hour", is_cancel().alias("cancel")
    )
    cancel_mask = bit_or(when(col("cancel"), col("ids"))).over(
        Window.partitionBy("block")
    )
    pending_mask = bitwise_not(zeroifnull("stored")).bitwiseOR(zeroifnull(cancel_mask))
    pending_files = (
        incoming.agg(bitmap.alias("ids"))
        .join(stored_df.groupBy(block).agg(bitmap.alias("stored")), "block", "left")
        .withColumn("undecided", col("ids").bitwiseAND(pending_mask))
        .filter("NOT cancel AND undecided <> 0")
    )
    return raw.filter(
        is_cancel() | col("file_hour").isNull() | _in_file_hours(pending_files)
    )


def get_cancelled_ids(clean_df: DataFrame) -> DataFrame:
    """Return the distinct ids referenced by cancellation rows, as ``event_id``."""
    return (
        clean_df.filter(is_cancel())
        .select(col("ref_event_id").alias("event_id"))
        .distinct()
    )


def get_affected_ids(raw: DataFrame) -> DataFrame:
    """Return the rows' own ids and the ids of the sales they cancel, without deduplicating."""
    ids = array("event_id", when(is_cancel(), col("ref_event_id")))
    return raw.select(explode(ids).alias("event_id"))


def to_unflagged_silver(clean_df: DataFrame) -> DataFrame:
    """Convert non-cancellation rows to the silver schema, with ``is_cancelled`` set to false."""
    silver_columns = {"is_cancelled": lit(False), "event_date": date_of("event_ts")}
    return clean_df.filter(~is_cancel()).withColumns(silver_columns)


def flag_cancelled(silver: DataFrame, cancelled: DataFrame) -> DataFrame:
    """Set ``is_cancelled`` for the given ids, which must be distinct. Flags are never cleared."""
    lookup = cancelled.select("event_id", lit(True).alias("named"))
    flag = col("is_cancelled") | col("named").isNotNull()
    return (
        silver.join(lookup, "event_id", "left")
        .withColumn("is_cancelled", flag)
        .drop("named")
    )


def fold_cancels(clean_df: DataFrame) -> DataFrame:
    """Build silver rows, replacing each cancellation with a flag on the row it references.

    Arrival order does not matter. Deduplicated rows are already partitioned by ``event_id``, so
    only the distinct cancelled ids are shuffled.
    """
    return flag_cancelled(to_unflagged_silver(clean_df), get_cancelled_ids(clean_df))


def apply_corrections(raw: DataFrame, corrections: DataFrame) -> DataFrame:
    """Replace all rows of each corrected file hour with the rows from ``corrections``."""
    unchanged_df = raw.filter(~_in_file_hours(corrections))
    return unchanged_df.unionByName(corrections, allowMissingColumns=True).select(
        raw.columns
    )


def get_corrected_ids(raw: DataFrame, corrections: DataFrame) -> DataFrame:
    """Return the distinct ``event_id`` values that the corrections can affect.

    These are the operations in the corrected hours, before or after correction, plus any
    operations cancelled by them or by their duplicates.
    """
    columns = ["event_id", *CANCEL_COLUMNS]
    affected_df = (
        raw.filter(_in_file_hours(corrections))
        .select(columns)
        .union(corrections.select(columns))
    )
    cancels = (
        raw.filter(is_cancel())
        .select(columns)
        .join(affected_df, "event_id", "left_semi")
    )
    return get_affected_ids(affected_df.union(cancels)).dropna().distinct()


def _in_file_hours(feed: DataFrame) -> Column:
    """Check whether a row's file hour occurs in ``feed``. Collects at most 8,760 hours per year."""
    hours = feed.select("file_hour").dropna().distinct().collect()
    return (
        col("file_hour")
        .isin([timestamp_ntz_lit(hour) for (hour,) in hours])
        .eqNullSafe(True)
    )
