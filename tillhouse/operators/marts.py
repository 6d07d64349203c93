"""Data marts built from silver. Each accepts either the stored table or freshly cleaned rows."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, desc, when

from tillhouse.functions.metrics import (
    is_live_sale,
    count_live_receipts,
    affects_net_revenue,
    sum_net_kop,
)
from tillhouse.functions.money import mean_roubles, percent, to_roubles
from tillhouse.operators.joins import join_stores
from tillhouse.operators.ranking import top_n_per_group


def daily_revenue(silver: DataFrame, stores: DataFrame) -> DataFrame:
    """Aggregate net revenue and the number of non-cancelled receipts by day and region."""
    return (
        join_stores(silver, stores, "region")
        .groupBy("event_date", "region")
        .agg(
            to_roubles(sum_net_kop()).alias("revenue_rub"),
            count_live_receipts().alias("receipts"),
        )
    )


def average_check(silver: DataFrame, stores: DataFrame) -> DataFrame:
    """Compute the mean receipt amount by region, store format and loyalty, excluding returns."""
    receipt_count = count_distinct("receipt_id")
    return (
        join_stores(silver.filter(is_live_sale()), stores, "region", "format")
        .groupBy("region", "format", "is_loyalty")
        .agg(
            receipt_count.alias("receipts"),
            mean_roubles(F.sum("price_paid_kop"), receipt_count).alias("avg_check_rub"),
        )
    )


def top_products(
    silver: DataFrame, products: DataFrame, categories: DataFrame, count: int = 5
) -> DataFrame:
    """Return the top products per category by net revenue, excluding those not in ``products``.

    Uses the category recorded by the till. Returns reduce revenue but not quantity.
    """
    totals = (
        silver.filter(affects_net_revenue())
        .groupBy("category_id", "product_id")
        .agg(
            F.sum(when(is_live_sale(), col("quantity")).otherwise(0)).alias("quantity"),
            to_roubles(sum_net_kop()).alias("revenue_rub"),
        )
    )
    product_names = products.select("product_id", "product_name")
    enriched = totals.join(product_names, "product_id").join(categories, "category_id")
    return top_n_per_group(
        enriched, "category_id", count, desc("revenue_rub"), "product_id"
    ).select(
        "category_id",
        "group_name",
        "category_name",
        "rank",
        "product_id",
        "product_name",
        "quantity",
        "revenue_rub",
    )


def payment_mix(silver: DataFrame, stores: DataFrame) -> DataFrame:
    """Compute each payment method's share of sales per region, excluding returns."""
    totals = (
        join_stores(silver.filter(is_live_sale()), stores, "region")
        .groupBy("region", "payment_method")
        .agg(F.sum("price_paid_kop").alias("paid_kop"))
    )
    paid_kop = col("paid_kop")
    return totals.select(
        "region",
        "payment_method",
        to_roubles(paid_kop).alias("revenue_rub"),
        percent(paid_kop, F.sum(paid_kop).over(Window.partitionBy("region"))).alias(
            "share_pct"
        ),
    )


def discounts(silver: DataFrame, stores: DataFrame) -> DataFrame:
    """Aggregate net revenue at regular and paid prices, and the discount, by day and region."""
    regular_kop = sum_net_kop("price_regular_kop")
    paid_kop = sum_net_kop()
    return (
        join_stores(silver, stores, "region")
        .groupBy("event_date", "region")
        .agg(
            to_roubles(regular_kop).alias("regular_rub"),
            to_roubles(paid_kop).alias("revenue_rub"),
            to_roubles(regular_kop - paid_kop).alias("discount_rub"),
        )
    )


def plan_attainment(
    silver: DataFrame, stores: DataFrame, targets: DataFrame
) -> DataFrame:
    """Compare net revenue with the total sales target for every store that has either."""
    target_totals = targets.groupBy("store_id").agg(
        F.sum("plan_rub").alias("plan_rub"), F.count("*").alias("plan_rows")
    )
    actuals = (
        silver.filter(affects_net_revenue())
        .groupBy("store_id")
        .agg(to_roubles(sum_net_kop()).alias("revenue_rub"))
    )
    match_status = (
        when(col("plan_rows").isNull(), "sales_only")
        .when(col("revenue_rub").isNull(), "plan_only")
        .otherwise("both")
    )
    return (
        target_totals.join(actuals, "store_id", "full")
        .join(stores, "store_id", "left")
        .select(
            "store_id",
            "store_name",
            "plan_rub",
            "revenue_rub",
            percent(col("revenue_rub"), col("plan_rub")).alias("attainment_pct"),
            match_status.alias("found_in"),
        )
    )
