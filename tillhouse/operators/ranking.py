"""Row numbering and top-N helpers for reports."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, row_number


def with_row_number(
    report: DataFrame, column_name: str, *order_by: Column | str
) -> DataFrame:
    """Add a global row number starting at 1.

    The window sorts in a single partition, so use this only for final reports whose size is
    bounded by a dimension or date range, never for operations or receipts.
    """
    return report.withColumn(column_name, row_number().over(Window.orderBy(*order_by)))


def top_n(df: DataFrame, n: int, *order_by: Column | str) -> DataFrame:
    """Return the top ``n`` rows with ``rank``. Scales because each task emits only its top N."""
    return with_row_number(df.orderBy(*order_by).limit(n), "rank", *order_by)


def top_n_per_group(
    df: DataFrame, group_key: str, n: int, *order_by: Column | str
) -> DataFrame:
    """Return the top ``n`` rows per group with ``rank``. Spark limits rows before the shuffle."""
    rank = row_number().over(Window.partitionBy(group_key).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(col("rank") <= n)
