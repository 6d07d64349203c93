"""Data profiling of the raw feed: duplicates, late arrivals, defects and anonymous customers."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    col,
    count,
    count_distinct,
    count_if,
    zeroifnull,
)

from tillhouse.functions.bitmaps import id_block, id_bitmap_agg
from tillhouse.functions.metrics import late_hours
from tillhouse.functions.money import percent
from tillhouse.operators.cleaning import DEFECT_FLAGS, with_defect_flags
from tillhouse.session import bounded_tasks, checkpoint
from tillhouse.sources.csv_files import till_file_name


def rows_per_file(raw: DataFrame) -> DataFrame:
    """Count the rows in each hourly file."""
    counts = raw.groupBy("file_hour").agg(count("*").alias("row_count"))
    source_file = till_file_name("file_hour").alias("source_file")
    return counts.select("file_hour", source_file, "row_count")


def code_counts(raw: DataFrame, *columns: str) -> DataFrame:
    """Count occurrences of each code in each of the given string columns, in a single pass."""
    codes = raw.unpivot([], list(columns), "column_name", "code")
    return codes.groupBy("column_name", "code").agg(count("*").alias("row_count"))


def profile_duplicates(raw: DataFrame) -> DataFrame:
    """Return a one-row summary counting duplicate rows and operations found in multiple files."""
    file_bitmaps = raw.groupBy(id_block("event_id").alias("block"), "file_hour").agg(
        count("*").alias("rows"), id_bitmap_agg("event_id").alias("ids")
    )
    prior_files_window = (
        Window.partitionBy("block")
        .orderBy("file_hour")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    resent_bitmap = col("ids").bitwiseAND(bit_or("ids").over(prior_files_window))
    block_counts = (
        file_bitmaps.withColumn("resent", resent_bitmap)
        .groupBy("block")
        .agg(
            F.sum("rows").alias("rows"),
            bit_count(bit_or("ids")).alias("events"),
            bit_count(bit_or("resent")).alias("resent"),
        )
    )
    row_count, event_count, resent_count = (
        zeroifnull(F.sum(name)) for name in ("rows", "events", "resent")
    )
    return block_counts.agg(
        row_count.alias("row_count"),
        event_count.alias("unique_events"),
        (row_count - event_count).alias("duplicates"),
        resent_count.alias("events_in_several_files"),
    )


def find_cross_file_duplicates(raw: DataFrame) -> DataFrame:
    """Return the operations that appear in more than one hourly file.

    The grouping key is nearly unique, so the aggregation runs eagerly with a bounded task size.
    """
    duplicates = (
        raw.filter(col("event_id").isNotNull())
        .groupBy("event_id")
        .agg(
            count_distinct("file_hour").alias("file_count"),
            count("*").alias("copies"),
            F.min("file_hour").alias("first_file_hour"),
            F.max("file_hour").alias("last_file_hour"),
        )
        .filter(col("file_count") > 1)
    )
    with bounded_tasks(raw.sparkSession, rows=raw.count()):
        return checkpoint(duplicates)


def profile_late_arrivals(raw: DataFrame) -> DataFrame:
    """Count rows by the lag in hours between event time and file hour."""
    return raw.groupBy(late_hours().alias("late_hours")).agg(
        count("*").alias("row_count")
    )


def profile_defects(raw: DataFrame, stores: DataFrame) -> DataFrame:
    """Return a one-row summary counting rows with each defect and rows rejected by cleaning."""
    return with_defect_flags(raw, stores).agg(
        count("*").alias("row_count"),
        *(count_if(defect).alias(defect) for defect in DEFECT_FLAGS),
        count_if(~col("is_valid")).alias("broken_rows"),
    )


def profile_anonymous_buyers(raw: DataFrame) -> DataFrame:
    """Count null customer IDs by loyalty status, to show how well an ID indicates membership."""
    row_count = count("*")
    anonymous_count = count_if(col("customer_id").isNull())
    return raw.groupBy("is_loyalty").agg(
        row_count.alias("row_count"),
        anonymous_count.alias("no_customer"),
        percent(anonymous_count, row_count).alias("no_customer_pct"),
        count_distinct("customer_id").alias("customers"),
    )
