"""Full load of the store, category and product dimension tables."""

import logging
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillhouse.lakehouse import Lakehouse
from tillhouse.operators.cleaning import deduplicate_by_arrival
from tillhouse.operators.reconciliation import reload_impact
from tillhouse.schemas import DIMENSIONS
from tillhouse.session import run_concurrently
from tillhouse.sources.csv_files import line_position, list_landing, read_dimension_file

log = logging.getLogger(__name__)

DIMENSION_FILES = {name: f"{name}.csv" for name in DIMENSIONS}


def load_dimensions(house: Lakehouse, landing: str) -> dict[str, int]:
    """Overwrite each dimension from its CSV file and return the new row counts.

    An incomplete export leaves all dimensions unchanged.
    """
    return replace_dimensions(house, **read_export(house.spark, landing))


def read_export(spark: SparkSession, landing: str) -> dict[str, DataFrame]:
    """Read each dimension's CSV file with its schema. All three files are required."""
    paths = {file.name: file.path for file in list_landing(spark, landing)}
    if missing := [file for file in DIMENSION_FILES.values() if file not in paths]:
        raise FileNotFoundError(f"{landing} lacks {', '.join(missing)}")
    return {
        name: read_dimension_file(spark, paths[file], DIMENSIONS[name])
        for name, file in DIMENSION_FILES.items()
    }


def preview_load(
    current: Mapping[str, DataFrame], silver_df: DataFrame, landing: str
) -> DataFrame:
    """Report what loading an export would insert, delete and update, and the revenue affected."""
    incoming = {
        name: deduplicate_by_arrival(
            df, DIMENSIONS[name].names, key=DIMENSIONS[name].names[0]
        )
        for name, df in read_export(silver_df.sparkSession, landing).items()
    }
    return reload_impact(current, incoming, silver_df)


def replace_dimensions(house: Lakehouse, **dimensions: DataFrame) -> dict[str, int]:
    """Overwrite the given dimensions, one commit each, and return the new row counts.

    Each is also registered as a table in the lakehouse namespace for catalog-only users.
    """
    house.namespace.create()

    def replace_dimension(name: str) -> int:
        df = dimensions[name]
        if "line_position" not in df.columns:
            df = df.withColumn("line_position", line_position(lit(""), lit(0)))
        snapshot = house.dimensions[name].replace(df)
        paths = house.dimensions[name].paths(snapshot.partitions)
        house.namespace.point(name, DIMENSIONS[name], *paths)
        log.info("%s: %d rows stored", name, snapshot.rows)
        return snapshot.rows

    steps = [partial(replace_dimension, name) for name in dimensions]
    return dict(zip(dimensions, run_concurrently(house.spark, *steps), strict=True))
