"""Reconcile row counts and amounts between two layers or two table versions."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_if,
    create_map,
    explode,
    expr,
    lit,
    struct,
    when,
    zeroifnull,
)

from tillhouse.functions.bitmaps import id_block, count_distinct_ids
from tillhouse.functions.clock import date_of
from tillhouse.functions.metrics import (
    is_cancel,
    is_return,
    is_sale,
    affects_net_revenue,
    sum_net_kop,
    paid_kop,
)
from tillhouse.functions.money import MONEY_DECIMAL, to_roubles
from tillhouse.operators.cleaning import (
    CANCEL_COLUMNS,
    clean_rows,
    fold_cancels,
    with_defect_flags,
)
from tillhouse.operators.joins import join_stores
from tillhouse.schemas import SOURCE_COLUMNS


def union_reports(label_column: str, reports: Mapping[object, DataFrame]) -> DataFrame:
    """Union reports with their key in a leading ``label_column``. Missing columns become null."""
    return _union_by_name(
        df.select(lit(key).alias(label_column), "*") for key, df in reports.items()
    )


def combine_totals_by_key(key: str, *totals: DataFrame) -> DataFrame:
    """Sum reports of exact numeric values into one row per ``key``, with 0 for missing totals."""
    combined = _union_by_name(totals)
    sums = [
        zeroifnull(F.sum(name)).alias(name) for name in combined.columns if name != key
    ]
    return combined.groupBy(key).agg(*sums)


def control_totals(df: DataFrame, partition_column: str, suffix: str) -> DataFrame:
    """Compute the control totals ``rows_<suffix>`` and ``paid_kop_<suffix>`` per partition."""
    return df.groupBy(partition_column).agg(
        count("*").alias(f"rows_{suffix}"),
        F.sum("price_paid_kop").alias(f"paid_kop_{suffix}"),
    )


def feed_totals(df: DataFrame, *keys: str) -> DataFrame:
    """Compute control totals per key for checking that a copy of the feed is complete."""
    block_totals = df.groupBy(*keys, id_block("event_id")).agg(
        count("*").alias("row_count"),
        count_distinct_ids("event_id").alias("unique_events"),
        count_if(col("customer_id").isNull()).alias("no_customer"),
        F.sum("price_paid_kop").alias("paid_kop"),
        F.min("event_ts").alias("first_ts"),
        F.max("event_ts").alias("last_ts"),
    )
    sum_columns = ("row_count", "unique_events", "no_customer", "paid_kop")
    return block_totals.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in sum_columns),
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
    )


def reconcile_row_counts(raw: DataFrame, stores: DataFrame) -> DataFrame:
    """Break down each file's row count into rejected, duplicate, cancel and silver rows."""
    raw_counts = (
        with_defect_flags(raw, stores)
        .groupBy("file_hour")
        .agg(count("*").alias("raw_rows"), count_if("is_valid").alias("valid_rows"))
    )
    clean_counts = (
        clean_rows(raw, stores, ["file_hour", "operation_type"])
        .groupBy("file_hour")
        .agg(count("*").alias("kept_rows"), count_if(is_cancel()).alias("cancel_rows"))
    )
    return combine_totals_by_key("file_hour", raw_counts, clean_counts).select(
        "file_hour",
        "raw_rows",
        (col("raw_rows") - col("valid_rows")).alias("rejected_rows"),
        (col("valid_rows") - col("kept_rows")).alias("duplicate_rows"),
        "cancel_rows",
        (col("kept_rows") - col("cancel_rows")).alias("silver_rows"),
    )


def revenue_bridge(raw: DataFrame, stores: DataFrame) -> DataFrame:
    """Reconcile raw sales to net revenue by day, itemizing each deduction."""
    raw_totals = (
        with_defect_flags(raw, stores)
        .groupBy(date_of("event_ts").alias("event_date"))
        .agg(
            paid_kop(is_sale()).alias("raw"),
            paid_kop(is_sale() & col("is_valid")).alias("valid"),
        )
    )
    clean_totals = (
        fold_cancels(
            clean_rows(raw, stores, ["event_ts", "price_paid_kop", *CANCEL_COLUMNS])
        )
        .groupBy("event_date")
        .agg(
            paid_kop(is_sale()).alias("clean"),
            paid_kop(is_sale() & col("is_cancelled")).alias("cancelled"),
            paid_kop(is_return()).alias("returned"),
            sum_net_kop().alias("net"),
        )
    )
    return combine_totals_by_key("event_date", raw_totals, clean_totals).select(
        "event_date",
        to_roubles(col("raw")).alias("raw_sales_rub"),
        to_roubles(col("raw") - col("valid")).alias("broken_rub"),
        to_roubles(col("valid") - col("clean")).alias("duplicate_rub"),
        to_roubles(col("cancelled")).alias("cancelled_rub"),
        to_roubles(col("returned")).alias("returned_rub"),
        to_roubles(col("net")).alias("net_rub"),
    )


def diff_silver(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the operations added, removed or changed between two versions of silver."""
    row_struct = struct(
        *(name for name in SOURCE_COLUMNS if name != "event_id"), "is_cancelled"
    )
    joined = old.select("event_id", row_struct.alias("old")).join(
        new.select("event_id", row_struct.alias("new")), "event_id", "full"
    )
    return joined.filter(~col("old").eqNullSafe(col("new"))).select(
        "event_id",
        _change_type().alias("change_type"),
        col("old.price_paid_kop").alias("old_paid_kop"),
        col("new.price_paid_kop").alias("new_paid_kop"),
        col("old.is_cancelled").alias("old_cancelled"),
        col("new.is_cancelled").alias("new_cancelled"),
    )


def reconcile_marts(
    daily_mart: DataFrame,
    payment_mart: DataFrame,
    avg_check_mart: DataFrame,
    silver: DataFrame,
    stores: DataFrame,
) -> DataFrame:
    """Reconcile each region of the daily mart with the payment and average check marts.

    Net revenue must equal sales minus returns. The published average check is rounded, so sales
    derived from it have a tolerance of half a kopeck per receipt.
    """
    returns = join_stores(silver.filter(is_return()), stores, "region")
    implied_sales = (col("receipts") * col("avg_check_rub")).cast(MONEY_DECIMAL)
    region_metrics = [
        daily_mart.select(
            "region", col("revenue_rub").alias("net_rub"), lit(1).alias("days")
        ),
        payment_mart.select("region", col("revenue_rub").alias("sales_rub")),
        returns.select(
            "region", to_roubles(col("price_paid_kop")).alias("returns_rub")
        ),
        avg_check_mart.select(
            "region",
            col("receipts").alias("check_receipts"),
            implied_sales.alias("check_sales_rub"),
        ),
    ]
    totals = (
        combine_totals_by_key("region", *region_metrics).filter("days > 0").drop("days")
    )
    amounts = {
        name: col(name).cast(MONEY_DECIMAL) for name in totals.columns if "_rub" in name
    }
    return totals.withColumns(amounts).withColumns(
        {
            "net_agrees": expr("net_rub = sales_rub - returns_rub"),
            "check_agrees": expr(
                "200 * abs(check_sales_rub - sales_rub) <= check_receipts"
            ),
        }
    )


def diff_dimension(old: DataFrame, new: DataFrame) -> DataFrame:
    """Diff two dimension versions keyed on the first column, listing changed IDs and columns."""
    key, *attributes = old.columns
    joined = old.select(key, struct(*attributes).alias("old")).join(
        new.select(key, struct(*attributes).alias("new")), key, "full"
    )
    changed_columns = (
        when(~col("old")[n].eqNullSafe(col("new")[n]), n) for n in attributes
    )
    return joined.filter(~col("old").eqNullSafe(col("new"))).select(
        col(key).alias("dim_id"),
        _change_type().alias("change_type"),
        when(_change_type() == "changed", concat_ws(",", *changed_columns)).alias(
            "changed_columns"
        ),
    )


def reload_impact(
    old: Mapping[str, DataFrame], new: Mapping[str, DataFrame], silver: DataFrame
) -> DataFrame:
    """Report the IDs a dimension reload would change, with their operation count and revenue."""
    changes = union_reports(
        "dim_name", {name: diff_dimension(old[name], new[name]) for name in old}
    )
    dim_ids = create_map(
        *(arg for name in old for arg in (lit(name), old[name].columns[0]))
    )
    totals = (
        silver.filter(affects_net_revenue())
        .select("*", explode(dim_ids).alias("dim_name", "dim_id"))
        .groupBy("dim_name", "dim_id")
        .agg(count("*").alias("operations"), sum_net_kop().alias("net"))
    )
    return changes.join(totals, ["dim_name", "dim_id"], "left").select(
        *changes.columns,
        zeroifnull("operations").alias("operations"),
        to_roubles(zeroifnull("net")).alias("revenue_rub"),
    )


def _change_type() -> Column:
    is_added = col("old").isNull()
    is_removed = col("new").isNull()
    return when(is_added, "added").when(is_removed, "removed").otherwise("changed")


def _union_by_name(reports: Iterable[DataFrame]) -> DataFrame:
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), reports
    )
