"""Build the marts from the silver table and publish them to the reporting database."""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_xor, col, xxhash64

from tillhouse.lakehouse import Lakehouse
from tillhouse.operators import marts
from tillhouse.operators.reconciliation import reconcile_marts
from tillhouse.session import bounded_tasks, run_concurrently

log = logging.getLogger(__name__)

DAILY_REVENUE = "mart_daily_revenue"
AVERAGE_CHECK = "mart_avg_check"
TOP_PRODUCTS = "mart_top_products"
PAYMENT_MIX = "mart_payment_mix"

# Maps each published table to its operator and the dimensions passed to it after silver.
MARTS: dict[str, tuple[Callable[..., DataFrame], tuple[str, ...]]] = {
    DAILY_REVENUE: (marts.daily_revenue, ("stores",)),
    AVERAGE_CHECK: (marts.average_check, ("stores",)),
    TOP_PRODUCTS: (marts.top_products, ("products", "categories")),
    PAYMENT_MIX: (marts.payment_mix, ("stores",)),
}


@dataclass(frozen=True)
class RefreshResult:
    """The dates recomputed by a refresh and the mart's resulting row count."""

    days: list[str]
    rows: int


def publish_mart(house: Lakehouse, name: str, silver_version: int | None = None) -> int:
    """Fully recompute and overwrite one of the ``MARTS``, and return the number of rows written."""
    operator, dimensions = MARTS[name]
    snapshot = house.silver.snapshot(silver_version)
    mart_df = operator(
        house.silver.read(snapshot.version), *map(house.dimension, dimensions)
    )
    with bounded_tasks(house.spark, rows=snapshot.rows):
        return house.reporting.replace(name, mart_df)


def publish_and_reconcile(house: Lakehouse) -> tuple[dict[str, int], DataFrame]:
    """Publish all ``MARTS`` from one silver snapshot, even if a merge commits concurrently.

    Returns each mart's row count and a per-region reconciliation of the published figures.
    """
    version = house.silver.snapshot().version
    reporting = house.reporting
    steps = (partial(publish_mart, house, name, version) for name in MARTS)
    row_counts = dict(zip(MARTS, run_concurrently(house.spark, *steps), strict=True))
    log.info("marts of silver version %d: %s", version, row_counts)
    published_dfs = map(reporting.read, (DAILY_REVENUE, PAYMENT_MIX, AVERAGE_CHECK))
    return row_counts, reconcile_marts(
        *published_dfs, house.silver.read(version), house.store_list()
    )


def refresh_daily_revenue(house: Lakehouse, stores: DataFrame) -> RefreshResult:
    """Refresh daily revenue, reading only the silver partitions changed since the last refresh.

    All dates are recomputed if a store was added, removed or moved to another region. The bookmark
    is committed after the mart is published, so a failure in between causes the next run to
    recompute the same dates.
    """
    refresh_log = house.logbook(f"{DAILY_REVENUE}_refreshes")
    current = house.silver.snapshot()
    last_run = refresh_log.snapshot()
    regions_hash = str(stores.agg(bit_xor(xxhash64("store_id", "region"))).first()[0])
    base_version = (
        last_run.bookmark("silver_version")
        if last_run.summary.get("regions") == regions_hash
        else 0
    )
    changed_partitions = (
        house.silver.snapshot(base_version).partitions ^ current.partitions
    )
    changed_dates = {partition.value for partition in changed_partitions}

    changed_df = house.silver.read_partitions(current.only(changed_dates))
    mart_df = marts.daily_revenue(changed_df, stores)
    if base_version:
        is_unchanged = ~col("event_date").cast("string").isin(changed_dates)
        mart_df = mart_df.unionByName(
            house.reporting.read(DAILY_REVENUE).filter(is_unchanged)
        )
    with bounded_tasks(
        house.spark,
        rows=sum(partition.rows for partition in current.only(changed_dates)),
    ):
        row_count = house.reporting.replace(DAILY_REVENUE, mart_df)
    refresh_log.commit(
        last_run, "refresh", silver_version=current.version, regions=regions_hash
    )
    return RefreshResult(sorted(changed_dates), row_count)
