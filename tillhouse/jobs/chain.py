"""End-to-end pipeline from CSV files to the published daily revenue mart."""

from tillhouse.jobs.acceptance import run_incremental_checks
from tillhouse.jobs.bronze import backfill, reload_redelivered
from tillhouse.jobs.dimensions import load_dimensions
from tillhouse.jobs.marts import refresh_daily_revenue
from tillhouse.jobs.silver import merge_new_loads
from tillhouse.lakehouse import Lakehouse
from tillhouse.session import run_concurrently


def run_revenue_pipeline(
    house: Lakehouse, dimension_landing: str, till_landing: str
) -> int:
    """Load, merge, validate and publish the data, and return the mart's row count.

    Each stage reads the previous stage's stored output and skips data it has already processed.
    Hourly runs therefore never scan the full history, and the pipeline can be restarted after an
    interruption at any point. A failed check leaves the mart unchanged.
    """

    def load_till_files() -> None:
        reload_redelivered(house.bronze, till_landing)
        backfill(house.bronze, till_landing)

    run_concurrently(
        house.spark, lambda: load_dimensions(house, dimension_landing), load_till_files
    )
    merge_new_loads(house)
    run_incremental_checks(house)
    return refresh_daily_revenue(house, house.store_list()).rows
