"""Arrow-based conversion of small datasets to and from Spark DataFrames."""

from collections.abc import Iterable, Sequence

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small, possibly empty DataFrame whose size is known to the optimizer."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def to_pandas(report_df: DataFrame, max_rows: int = 100_000) -> pd.DataFrame:
    """Collect a report for plotting. Raise instead of truncating if it exceeds ``max_rows``."""
    arrow_table = report_df.limit(max_rows + 1).toArrow()
    if arrow_table.num_rows > max_rows:
        raise ValueError(
            f"the result has more than {max_rows} rows; aggregate it in Spark first"
        )
    return arrow_table.to_pandas()
