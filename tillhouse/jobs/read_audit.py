"""Verify snapshot isolation by reading tables during writes and checking for partial results."""

from collections.abc import Callable, Iterable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, every, zeroifnull

from tillhouse.lakehouse import Lakehouse
from tillhouse.session import run_concurrently
from tillhouse.sources.literals import create_literal_df

LAYERS = ("bronze", "silver")

_READ_AUDIT_SCHEMA = """
    table_name string, version_no int, mid_write boolean, committed_rows bigint, rows bigint,
    paid_kop bigint
"""


def audit_reads(
    house: Lakehouse, writes: Iterable[tuple[str, Callable[[], object]]]
) -> DataFrame:
    """Run each write while a reader with separate table handles aggregates the target layer.

    The layer is read once concurrently with the write and once after the new files are staged but
    not yet committed. Every version is read again after all writes finish. Returns one row per
    layer and version: ``consistent`` is true if its reads match each other and the commit
    metadata, and ``reads_mid_write`` counts reads made while the next version was staged.
    """
    reader = Lakehouse(house.spark, house.root, house.namespace.name)
    audit_records = []

    def record_totals(
        layer: str, mid_write: bool = False, version: int | None = None
    ) -> None:
        table = getattr(reader, layer)
        snapshot = table.snapshot(version)
        df = table.read_partitions(snapshot.partitions)
        totals = df.agg(count("*"), zeroifnull(F.sum("price_paid_kop"))).first()
        audit_records.append(
            (layer, snapshot.version, mid_write, snapshot.rows, *totals)
        )

    for layer, write in writes:
        pre_commit_hooks = getattr(house, layer).before_commit
        pre_commit_hooks.append(partial(record_totals, layer, mid_write=True))
        try:
            run_concurrently(house.spark, write, partial(record_totals, layer))
        finally:
            pre_commit_hooks.pop()
    for layer in LAYERS:
        for version in range(1, getattr(reader, layer).snapshot().version + 1):
            record_totals(layer, version=version)

    row_counts_match = every(col("rows") == col("committed_rows"))
    return (
        create_literal_df(house.spark, audit_records, _READ_AUDIT_SCHEMA)
        .filter(col("version_no") > 0)
        .groupBy("table_name", "version_no")
        .agg(
            F.max("rows").alias("row_count"),
            F.max("paid_kop").alias("paid_kop"),
            (row_counts_match & (F.min("paid_kop") == F.max("paid_kop"))).alias(
                "consistent"
            ),
            count_if("mid_write").alias("reads_mid_write"),
        )
    )
