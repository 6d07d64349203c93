"""Dashboard queries over the published marts."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, count, desc, zeroifnull

from tillhouse.functions.money import MONEY_DECIMAL
from tillhouse.operators.ranking import with_row_number


def revenue_chart(daily_revenue: DataFrame) -> DataFrame:
    """Number the daily mart's rows in chart order: by date, then by descending revenue."""
    chart_df = daily_revenue.select("event_date", "region", "revenue_rub")
    order_cols = ("event_date", desc("revenue_rub"), asc_nulls_last("region"))
    return with_row_number(chart_df, "sort_no", *order_cols)


def running_revenue(daily_revenue: DataFrame) -> DataFrame:
    """Return each region's cumulative net revenue by date."""
    running_window = (
        Window.partitionBy("region")
        .orderBy("event_date")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    cumulative = F.sum("revenue_rub").over(running_window).cast(MONEY_DECIMAL)
    return daily_revenue.select(
        "region", "event_date", "revenue_rub", cumulative.alias("cumulative_rub")
    )


def check_by_region(average_check: DataFrame) -> DataFrame:
    """Return the average check across formats, both weighted by receipts and as a mean of means.

    A chart that averages the mart's rows shows the latter, which overweights small formats.
    """
    total = F.sum(col("avg_check_rub") * col("receipts")).cast("double")
    return average_check.groupBy("region", "is_loyalty").agg(
        F.sum("receipts").alias("receipts"),
        (F.sum("avg_check_rub").cast("double") / count("*")).alias("mean_of_means_rub"),
        (total / F.sum("receipts")).alias("weighted_avg_rub"),
    )


def restatement(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare each row of a refreshed daily mart with the previously published revenue."""
    join_condition = (col("after.event_date") == col("before.event_date")) & col(
        "after.region"
    ).eqNullSafe(col("before.region"))
    old_revenue = col("before.revenue_rub")
    new_revenue = col("after.revenue_rub")
    return (
        after.alias("after")
        .join(before.alias("before"), join_condition, "left")
        .select(
            "after.event_date",
            "after.region",
            old_revenue.alias("revenue_before_rub"),
            new_revenue.alias("revenue_after_rub"),
            (new_revenue - zeroifnull(old_revenue))
            .cast(MONEY_DECIMAL)
            .alias("change_rub"),
        )
    )
