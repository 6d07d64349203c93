"""Category management reports on silver: ABC analysis and promotion lift.

Sales are aggregated by product and restricted to known products before ranking, so no window is
larger than the product dimension.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count_if, lit, try_divide, when

from tillhouse.functions.metrics import is_live_sale
from tillhouse.functions.money import percent, to_roubles

# A product gets the first class whose limit exceeds the category share of higher-ranked products.
CLASS_LIMITS_PCT = {"A": 80, "B": 95}
LONG_TAIL_CLASS = "C"

# The minimum daily discount that counts as a promotion. Loyalty members already get up to 5% off.
PROMOTION_DISCOUNT_PCT = 10


def abc_classes(silver: DataFrame, products: DataFrame) -> DataFrame:
    """Return each sold product's sales share and ABC class within its category in ``products``."""
    totals = (
        silver.filter(is_live_sale())
        .groupBy("product_id")
        .agg(F.sum("price_paid_kop").alias("paid_kop"))
        .join(products, "product_id")
    )
    category_window = Window.partitionBy("category_id")
    paid = col("paid_kop")
    category_total = F.sum(paid).over(category_window)
    running_total = F.sum(paid).over(category_window.orderBy(paid.desc(), "product_id"))
    classes = [
        when((running_total - paid) * 100 < category_total * limit, name)
        for name, limit in CLASS_LIMITS_PCT.items()
    ]
    return totals.select(
        "category_id",
        "product_id",
        "product_name",
        to_roubles(paid).alias("sales_rub"),
        percent(paid, category_total).alias("share_pct"),
        percent(running_total, category_total).alias("cumulative_pct"),
        coalesce(*classes, lit(LONG_TAIL_CLASS)).alias("abc_class"),
    )


def promotion_lift(silver: DataFrame, products: DataFrame) -> DataFrame:
    """Compare each promoted product's mean daily units on promotion and non-promotion days.

    The feed has no promotion flag, so promotion days are inferred from the discount. Days without
    a sale of the product are excluded, and ``lift`` is null if it only sold on promotion days.
    """
    paid = F.sum("price_paid_kop")
    regular = F.sum("price_regular_kop")
    on_promotion = (regular > 0) & (
        (regular - paid) * 100 >= regular * PROMOTION_DISCOUNT_PCT
    )
    daily_sales = (
        silver.filter(is_live_sale())
        .groupBy("product_id", "event_date")
        .agg(F.sum("quantity").alias("units"), on_promotion.alias("promoted"))
    )

    def avg_daily_units(condition: Column) -> Column:
        return avg(when(condition, col("units")))

    is_promoted = col("promoted")
    return (
        daily_sales.groupBy("product_id")
        .agg(
            count_if(is_promoted).alias("promotion_days"),
            count_if(~is_promoted).alias("other_days"),
            avg_daily_units(is_promoted).alias("promotion_units"),
            avg_daily_units(~is_promoted).alias("other_units"),
            try_divide(
                avg_daily_units(is_promoted), avg_daily_units(~is_promoted)
            ).alias("lift"),
        )
        .filter(col("promotion_days") > 0)
        .join(products.select("product_id", "product_name"), "product_id")
    )
