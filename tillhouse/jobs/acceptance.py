"""Data quality checks that silver must pass before the marts are published.

Duplicates, cancellation rows and invalid rows raise ``DataQualityError``. Finding no cancelled
sales only logs a warning, since a short period may legitimately have none.
"""

import logging

from pyspark.sql import DataFrame, Row

from tillhouse.lakehouse import Lakehouse
from tillhouse.operators.id_spread import IdDistribution
from tillhouse.operators.quality import DataQualityError, acceptance_checks

log = logging.getLogger(__name__)

BLOCKING_CHECKS = ("no_duplicates", "no_cancel_rows", "no_broken_rows")


def run_acceptance_checks(silver_df: DataFrame) -> Row:
    """Run the four acceptance checks on silver rows and return their counts and results."""
    results = acceptance_checks(silver_df).first()
    if failed := [check for check in BLOCKING_CHECKS if not results[check]]:
        raise DataQualityError(f"silver fails {', '.join(failed)}: {results.asDict()}")
    if results.row_count and not results.cancels_applied:
        log.warning(
            "none of the %d silver rows checked is cancelled", results.row_count
        )
    return results


def run_incremental_checks(house: Lakehouse) -> Row:
    """Validate partitions changed since silver last passed, plus rows they might duplicate."""
    acceptance_log = house.logbook("silver_acceptances")
    silver = house.silver
    last_run = acceptance_log.snapshot()
    accepted = silver.snapshot(last_run.bookmark("silver_version"))
    current = silver.snapshot()
    changed_df = silver.read_partitions(current.partitions - accepted.partitions)
    unchanged_df = silver.read_partitions(current.partitions & accepted.partitions)
    results = run_acceptance_checks(
        changed_df.union(unchanged_df.filter(IdDistribution.of(changed_df).covers()))
    )
    acceptance_log.commit(last_run, "accept", silver_version=current.version)
    return results
