"""Plan inputs, read from a directory of tables or a lakehouse, and the default date range."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tillhouse import schemas
from tillhouse.functions.clock import date_of, is_on_date, timestamp_ntz_lit
from tillhouse.lakehouse import Lakehouse
from tillhouse.operators.cleaning import CANCEL_COLUMNS, clean_rows, fold_cancels

# Default date range for the plans.
FIRST_HOUR = datetime(2026, 9, 4, 0)
LAST_HOUR = datetime(2026, 9, 6, 23)
LAST_DAY = LAST_HOUR.date()
RECEIPT_DAY = date(2026, 9, 5)

INPUT_SCHEMAS = {
    "till_operations": schemas.FEED,
    "till_corrections": schemas.FEED,
    "till_export_lines": schemas.TILL_LINES,
    "dim_export_lines": schemas.DIMENSION_LINES,
    "store_targets": schemas.STORE_TARGETS,
    "store_scenarios": schemas.STORE_SCENARIOS,
    **schemas.DIMENSIONS,
}

_REVENUE_COLUMNS = ("event_ts", "store_id", "price_paid_kop", *CANCEL_COLUMNS)


class Inputs:
    """Reads ``<data_dir>/<name>.parquet`` with its declared schema, unless set in ``overrides``."""

    def __init__(self, spark: SparkSession, data_dir: str, **overrides: DataFrame):
        self._spark = spark
        self._data_dir = data_dir
        self._opened = overrides

    def table(self, name: str) -> DataFrame:
        """Return an input table by its name in ``INPUT_SCHEMAS``."""
        if name not in self._opened:
            reader = self._spark.read.schema(INPUT_SCHEMAS[name])
            self._opened[name] = reader.parquet(f"{self._data_dir}/{name}.parquet")
        return self._opened[name]

    @property
    def raw(self) -> DataFrame:
        """The rows of the hourly files, typed but not cleaned."""
        return self.table("till_operations")

    @property
    def stores(self) -> DataFrame:
        """The store dimension table."""
        return self.table("stores")

    def before(self, day: date) -> "Inputs":
        """Return the inputs with the raw feed restricted to files from before ``day``."""
        prior_rows = self.raw.filter(col("file_hour") < timestamp_ntz_lit(day))
        return Inputs(
            self._spark,
            self._data_dir,
            **(self._opened | {"till_operations": prior_rows}),
        )

    def days_of_files(self) -> list[tuple[date, DataFrame]]:
        """Split the raw feed by file date into ``(date, DataFrame)`` pairs, in date order.

        Spark cannot push ``TIMESTAMP_NTZ`` predicates down to Parquet, so each day also filters on
        its event ID range to enable data skipping.
        """
        id_ranges = self.raw.groupBy(date_of("file_hour")).agg(
            F.min("event_id"), F.max("event_id")
        )
        event_id = col("event_id")
        return [
            (
                day,
                self.raw.filter(
                    is_on_date("file_hour", day) & event_id.between(min_id, max_id)
                ),
            )
            for day, min_id, max_id in sorted(id_ranges.collect())
        ]

    def silver(self, *extra_columns: str) -> DataFrame:
        """Compute silver on the fly: ID, time, store, type, amount paid and ``extra_columns``."""
        return fold_cancels(
            clean_rows(self.raw, self.stores, [*_REVENUE_COLUMNS, *extra_columns])
        )


class StoredInputs(Inputs):
    """Reads lakehouse tables, falling back to Parquet files in its root for other inputs."""

    def __init__(self, lakehouse: Lakehouse):
        dimensions = {name: lakehouse.dimension(name) for name in schemas.DIMENSIONS}
        super().__init__(
            lakehouse.spark,
            lakehouse.root,
            till_operations=lakehouse.bronze.read(),
            **dimensions,
        )
        self._silver = lakehouse.silver

    def silver(self, *extra_columns: str) -> DataFrame:
        """Read the stored silver table. Spark prunes unused date partitions and columns."""
        return self._silver.read()


def open_inputs(spark: SparkSession, data_dir: str) -> Inputs:
    """Open the inputs in ``data_dir``, either a lakehouse root or a directory of Parquet tables."""
    lakehouse = Lakehouse(spark, data_dir)
    return (
        StoredInputs(lakehouse)
        if lakehouse.bronze.exists()
        else Inputs(spark, data_dir)
    )
