"""Builders for small test inputs. All stores, products and operations are synthetic."""

from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillhouse.plans.inputs import INPUT_SCHEMAS
from tillhouse.schemas import FEED, SOURCE_COLUMNS
from tillhouse.sources.literals import create_literal_df

START = datetime(2026, 9, 4)
HEADER = ",".join(SOURCE_COLUMNS)

STORE_ROWS = [
    {
        "store_id": 1,
        "store_name": 'Mill, "Old"',
        "region": "North",
        "format": "hypermarket",
    },
    {"store_id": 2, "store_name": "Пристань", "region": "Юг", "format": "supermarket"},
    {"store_id": 3, "store_name": "Пристань", "region": None, "format": "convenience"},
    {"store_id": 4, "store_name": None, "region": "north ", "format": None},
]
STORE_IDS = [store["store_id"] for store in STORE_ROWS]
UNLISTED_STORE = 9999

DIMENSION_FILES = {
    "stores.csv": [
        "store_id,store_name,city,region,format,open_date",
        '1,"Mill, ""Old""",Ayr,North,hypermarket,2021-05-09',
        "2,back\\slash, Ely ,Юг,supermarket,2021-02-30",
        "",
        "3,Пристань",
        "1,Mill again,Ayr,West,hypermarket,2022-01-01,surplus",
        "x,No id,Ayr,North,,",
    ],
    "categories.csv": [
        "category_id,category_name,group_name",
        "10,Tea,Drinks",
        '11,"",',
    ],
    "products.csv": [
        "product_id,product_name,category_id,base_price_kop",
        '100,"Green, loose\\",10,250',
        "101,Black,10,2.5",
        "101,Black,10,2.5",
    ],
}


def hour(hour_offset: int) -> datetime:
    """Return the timestamp ``hour_offset`` hours after ``START``."""
    return START + timedelta(hours=hour_offset)


def sale(event_id: int, at: float = 10, file: int | None = None, **changes) -> dict:
    """Build a valid sale ``at`` hours after ``START``; ``file`` defaults to the event's hour."""
    return {
        "event_id": event_id,
        "event_ts": START + timedelta(milliseconds=round(at * 3_600_000)),
        "receipt_id": event_id,
        "line_no": 1,
        "store_id": 1,
        "product_id": 100,
        "category_id": 10,
        "customer_id": None,
        "is_loyalty": False,
        "operation_type": "SALE",
        "quantity": 1,
        "price_regular_kop": 1000,
        "price_paid_kop": 1000,
        "payment_method": "CARD",
        "ref_event_id": None,
        "file_hour": hour(int(at) if file is None else file),
    } | changes


def make_cancel(event_id: int, of: int | None, **changes) -> dict:
    """Build a valid CANCEL for event ``of``; accepts the same options as ``sale``."""
    return sale(event_id, operation_type="CANCEL", ref_event_id=of, **changes)


def make_refund(event_id: int, of: int | None, **changes) -> dict:
    """Build a valid RETURN for event ``of``; accepts the same options as ``sale``."""
    return sale(event_id, operation_type="RETURN", ref_event_id=of, **changes)


def make_df(
    spark: SparkSession, rows: Iterable[dict], schema: StructType = FEED
) -> DataFrame:
    """Create a DataFrame from dicts, filling missing fields with null."""
    return create_literal_df(
        spark, [[row.get(name) for name in schema.names] for row in rows], schema
    )


def collect_records(df: DataFrame, *sort_columns: str) -> list[dict]:
    """Collect all rows as dicts, optionally sorted by the given columns."""
    table = df.toArrow()
    return (
        table.sort_by([(name, "ascending") for name in sort_columns])
        if sort_columns
        else table
    ).to_pylist()


def values(df: DataFrame, column: str = "event_id") -> list:
    """Collect a column's values in ascending order, nulls last."""
    return [row[column] for row in collect_records(df.select(column), column)]


def collect_as_map(df: DataFrame, key: str, value: str) -> dict:
    """Collect two columns into a dict, asserting that the keys are unique."""
    records = collect_records(df.select(key, value))
    by_key = {row[key]: row[value] for row in records}
    assert len(by_key) == len(records), f"{key} repeats"
    return by_key


def csv_line(operation: dict) -> str:
    """Serialize an operation as a line in the point-of-sale CSV format."""

    def format_field(value: object) -> str:
        if isinstance(value, datetime):
            return value.isoformat(" ", "milliseconds")
        if isinstance(value, bool):
            return str(value).lower()
        return "" if value is None else str(value)

    return ",".join(format_field(operation[name]) for name in SOURCE_COLUMNS)


def file_name(hour_offset: int) -> str:
    """Return the name of the sales file for the given hour."""
    return f"sales_{hour(hour_offset):%Y-%m-%dT%H}.csv"


def write_landing_file(
    landing_dir: Path, hour_offset: int, rows: Sequence[dict | str], delivery: int = 1
) -> str:
    """Write an hourly sales file from operations or raw CSV lines; return the landing directory."""
    delivery_dir = (
        landing_dir if delivery == 1 else landing_dir / f"delivery={delivery}"
    )
    lines = [row if isinstance(row, str) else csv_line(row) for row in rows]
    write_lines(delivery_dir / file_name(hour_offset), [HEADER, *lines])
    return str(landing_dir)


def write_dimension_files(landing_dir: Path) -> str:
    """Write the three dimension files and return the landing directory."""
    for name, lines in DIMENSION_FILES.items():
        write_lines(landing_dir / name, lines)
    return str(landing_dir)


def write_lines(path: Path, lines: Iterable[str]) -> None:
    """Write lines to a text file, creating parent directories as needed."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")


def write_tables(data_dir: Path, **tables: Sequence[dict]) -> str:
    """Write the plans' input tables as Parquet; omitted tables are written empty."""
    for name, schema in INPUT_SCHEMAS.items():
        table = pa.Table.from_pylist(
            list(tables.get(name, [])), to_arrow_schema(schema)
        )
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a Spark session config value."""
    previous_value = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.unset(name)
        if previous_value is not None:
            spark.conf.set(name, previous_value)
