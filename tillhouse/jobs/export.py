"""Export the hourly feed as CSV, partitioned by date."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DateType

from tillhouse.functions.clock import date_of
from tillhouse.schemas import SOURCE_COLUMNS, TILL_FILE, build_schema
from tillhouse.sources.csv_files import (
    TILL_CSV_OPTIONS,
    latest_by_hour,
    list_landing,
    read_till_files,
)
from tillhouse.sources.editions import Publisher, get_current_edition


def export_days(spark: SparkSession, landing: str, export_path: str) -> str:
    """Export the latest till files to ``file_date=<day>`` partitions and return the output path.

    The output uses the till file format, including headers. There is no shuffle, so each date has
    one part file per task that read it. A rerun publishes a new version that replaces all
    previously exported partitions.
    """
    feed = read_till_files(spark, latest_by_hour(list_landing(spark, landing)).values())
    export_df = feed.select(*SOURCE_COLUMNS, date_of("file_hour").alias("file_date"))
    writer = export_df.write.partitionBy("file_date").options(**TILL_CSV_OPTIONS)
    return Publisher(spark).publish(export_path, writer.csv)


def read_export(spark: SparkSession, export_path: str) -> DataFrame:
    """Read the current export, including the ``file_date`` partition column."""
    reader = spark.read.schema(build_schema(TILL_FILE, file_date=DateType()))
    return reader.options(**TILL_CSV_OPTIONS).csv(
        get_current_edition(spark, export_path)
    )
