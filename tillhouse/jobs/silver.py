"""Merge raw events into silver: one row per event, with cancellations stored as a flag.

The first write of an event wins; later merges can only set its cancellation flag. A merge sizes its
tasks from the batch row count, cleans the batch with one shuffle on ``event_id``, and caches it
with that partitioning while looking up existing IDs in the batch's ranges. Those IDs are also
shuffled once. Only date partitions with inserts or flag updates are rewritten, and they are
committed atomically.
"""

import logging
from collections.abc import Set
from contextlib import AbstractContextManager, nullcontext
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_distinct, lit, posexplode

from tillhouse.functions.clock import date_of
from tillhouse.functions.metrics import is_cancel
from tillhouse.lakehouse import Lakehouse
from tillhouse.operators.cleaning import (
    CANCEL_COLUMNS,
    get_cancelled_ids,
    clean_rows,
    flag_cancelled,
    fold_cancels,
    get_affected_ids,
    to_unflagged_silver,
    prune_merged_files,
)
from tillhouse.operators.id_spread import IdDistribution, id_bucket
from tillhouse.operators.joins import split_by_candidate_ids
from tillhouse.session import bounded_scan, bounded_tasks, cached
from tillhouse.sources.versioned import Partition, Snapshot, VersionedTable

log = logging.getLogger(__name__)

# Each task writes one file per date in its input. Above this many dates, a second shuffle costs
# less than the extra small files. Small batches are coalesced into a few write tasks.
MAX_DAYS_UNGROUPED = 8
MIN_ROWS_PER_TASK = 50_000

# Limits the work lost when a merge is interrupted and the cleaned rows cached on the executors.
MAX_ROWS_PER_MERGE = 250_000_000


@dataclass(frozen=True)
class MergeReport:
    """A merge's change counts and resulting table totals, also recorded in its commit."""

    inserted: int
    flagged: int
    total_rows: int
    total_cancelled: int


def merge(
    silver: VersionedTable,
    raw_df: DataFrame,
    stores: DataFrame,
    apply_cancels: bool = True,
) -> MergeReport:
    """Insert new events from ``raw_df`` and apply its cancellations.

    If ``apply_cancels`` is false, only inserts are written and the next merge sets the flags. A
    cancellation whose sale is in neither silver nor ``raw_df`` is dropped, so use
    ``merge_increment`` for incremental loads. For files with nothing to insert, only the
    cancellations are cleaned.
    """
    base = silver.snapshot()
    id_distribution = IdDistribution.of(raw_df)
    with (
        _merge_partitioning(silver, base, raw_df, id_distribution.count),
        bounded_scan(raw_df, id_distribution.count),
    ):
        raw_df = _filter_unmerged(
            base, raw_df, stores, _stored_near(silver, base, id_distribution)
        )
        with cached(clean_rows(raw_df, stores)) as clean_df:
            with _cache_stored_by_id(
                silver, base, IdDistribution.of(get_affected_ids(clean_df))
            ) as existing_df:
                new_df = clean_df.join(existing_df, "event_id", "left_anti")
                cancelled_ids_df = get_cancelled_ids(clean_df).filter(
                    lit(apply_cancels)
                )
                return _write(
                    silver,
                    base,
                    existing_df,
                    new_df,
                    cancelled_ids_df,
                    id_distribution.count,
                )


def merge_increment(
    house: Lakehouse, batch: DataFrame, stores: DataFrame, **summary: object
) -> MergeReport:
    """Merge one incremental batch, with the same result as merging all batches at once.

    A ledger records every cancellation, so one that arrives before its sale is applied when the
    sale arrives, and a redelivered one is treated as a duplicate. The ledger commits last: after a
    failure between the two commits, retrying the batch adds nothing to silver and completes the
    ledger. As in ``merge``, files with nothing to insert contribute only their cancellations.
    """
    silver, ledger = house.silver, house.cancel_ledger
    base = silver.snapshot()
    ledger_base = ledger.snapshot()
    id_distribution = IdDistribution.of(get_affected_ids(batch))
    ledger_df = ledger.read_partitions(
        ledger_base.only(id_distribution.buckets)
    ).filter(id_distribution.covers())
    with (
        _merge_partitioning(silver, base, batch, id_distribution.count),
        bounded_scan(batch, id_distribution.count),
        _cache_stored_by_id(silver, base, id_distribution) as existing_df,
        cached(
            clean_rows(_filter_unmerged(base, batch, stores, existing_df), stores)
        ) as clean_df,
    ):
        # Materialize the cache so Spark can use its partitioning when planning the joins.
        clean_df.count()
        new_df = clean_df.join(existing_df, "event_id", "left_anti")
        new_df = new_df.join(
            ledger_df.filter("NOT is_cancelled"), "event_id", "left_anti"
        )
        with cached(_ledger_entries(new_df)) as entries_df:
            cancelled_ids_df = (
                entries_df.union(ledger_df)
                .filter("is_cancelled")
                .select("event_id")
                .distinct()
            )
            report = _write(
                silver,
                base,
                existing_df,
                new_df,
                cancelled_ids_df,
                id_distribution.count,
                **summary,
            )
            ledger.append(
                entries_df,
                id_distribution.buckets,
                **{**ledger_base.summary, **summary},
            )
    return report


def merge_new_loads(
    house: Lakehouse, everything: bool = False, max_rows: int = MAX_ROWS_PER_MERGE
) -> list[MergeReport]:
    """Read and merge only the bronze partitions loaded since the last run.

    A large backlog is split into batches, oldest hours first, and resumes after the last completed
    batch. With ``everything``, all hours are reprocessed, which picks up rows for stores since
    added to the store dimension.
    """
    progress = Snapshot() if everything else house.cancel_ledger.snapshot()
    last_merged = house.bronze.snapshot(progress.bookmark("bronze_version"))
    last_started = house.bronze.snapshot(progress.bookmark("begun_version"))
    completed = {
        partition
        for partition in last_started.partitions
        if partition.value <= progress.summary["through_hour"]
    }

    current = house.bronze.snapshot()
    stores = house.store_list()
    batches = _batch_hours(
        current.partitions - last_merged.partitions - completed, max_rows
    )
    return [
        merge_increment(
            house,
            house.bronze.read_partitions(batch),
            stores,
            bronze_version=(
                current.version if batch is batches[-1] else last_merged.version
            ),
            begun_version=current.version,
            through_hour=batch[-1].value,
        )
        for batch in batches
    ]


def rebuild(silver: VersionedTable, raw_df: DataFrame, stores: DataFrame) -> Snapshot:
    """Fully rebuild the table from ``raw_df`` so that corrections take effect."""
    row_count, date_count = raw_df.agg(
        count("*"), count_distinct(date_of("event_ts"))
    ).first()
    silver_df = fold_cancels(clean_rows(raw_df, stores))
    with (
        bounded_tasks(raw_df.sparkSession, rows=row_count),
        bounded_scan(raw_df, row_count),
    ):
        return silver.replace(
            silver.regroup(silver_df) if date_count > MAX_DAYS_UNGROUPED else silver_df
        )


def rebuild_from_bronze(house: Lakehouse) -> Snapshot:
    """Rebuild silver and the cancellation ledger from the current bronze table and store list."""
    current = house.bronze.snapshot()
    stores = house.store_list()
    raw_df = house.bronze.read_partitions(current.partitions)
    silver_snapshot = rebuild(house.silver, raw_df, stores)
    ledger = house.cancel_ledger
    entries_df = _ledger_entries(clean_rows(raw_df, stores, CANCEL_COLUMNS))
    with bounded_tasks(house.spark, rows=current.rows):
        ledger.replace(ledger.regroup(entries_df), bronze_version=current.version)
    return silver_snapshot


def _merge_partitioning(
    silver: VersionedTable, base: Snapshot, batch: DataFrame, rows: int
) -> AbstractContextManager[None]:
    """Size tasks for the batch and largest date partitions so merge joins are co-partitioned."""
    largest_row_counts = sorted(partition.rows for partition in base.partitions)[
        -MAX_DAYS_UNGROUPED:
    ]
    return bounded_tasks(
        silver.spark, batch.sparkSession, rows=max(rows, sum(largest_row_counts))
    )


def _stored_near(
    silver: VersionedTable, base: Snapshot, spread: IdDistribution
) -> DataFrame:
    """Return the ID, date and flag of existing rows that the batch might duplicate or cancel."""
    existing_df = silver.read_partitions(base.partitions).filter(
        spread.covers() & lit(base.rows > 0)
    )
    return existing_df.select("event_id", "event_date", "is_cancelled")


def _cache_stored_by_id(
    silver: VersionedTable, base: Snapshot, spread: IdDistribution
) -> AbstractContextManager[DataFrame]:
    """Cache ``_stored_near`` for all merge joins, partitioned and sorted like the cleaned batch."""
    existing_df = _stored_near(silver, base, spread)
    if not (base.rows and spread.count):
        return nullcontext(existing_df)
    return cached(existing_df.repartition("event_id").sortWithinPartitions("event_id"))


def _filter_unmerged(
    base: Snapshot, raw_df: DataFrame, stores: DataFrame, existing_df: DataFrame
) -> DataFrame:
    """Apply ``prune_merged_files`` if the table is non-empty and the feed has ``file_hour``."""
    if base.rows and "file_hour" in raw_df.columns:
        return prune_merged_files(raw_df, stores, existing_df)
    return raw_df


def _ledger_entries(clean_df: DataFrame) -> DataFrame:
    """Return each cancellation's own ID and its referenced ID, the latter with ``is_cancelled``."""
    exploded_ids = posexplode(array("event_id", "ref_event_id")).alias(
        "place", "event_id"
    )
    entries_df = clean_df.filter(is_cancel()).select(exploded_ids).dropna().distinct()
    return entries_df.select(
        "event_id",
        (col("place") == 1).alias("is_cancelled"),
        id_bucket().alias("id_bucket"),
    )


def _batch_hours(hours: Set[Partition], max_rows: int) -> list[list[Partition]]:
    """Batch whole hourly partitions in order. Only a single-hour batch may exceed ``max_rows``."""
    batches, row_count = [], 0
    for hour in sorted(hours, key=lambda partition: partition.value):
        if not batches or row_count + hour.rows > max_rows:
            batches.append([])
            row_count = 0
        batches[-1].append(hour)
        row_count += hour.rows
    return batches


def _write(
    silver: VersionedTable,
    base: Snapshot,
    existing_df: DataFrame,
    new_df: DataFrame,
    cancelled_ids_df: DataFrame,
    input_row_count: int,
    **summary: object,
) -> MergeReport:
    """Rewrite and commit the date partitions that have new or newly cancelled rows.

    The write tasks also look up existing IDs, so the task count is based on ``input_row_count``.
    Existing rows that cannot match a cancellation bypass the join and are never shuffled.
    """
    inserts_df = to_unflagged_silver(new_df)
    updates_df = existing_df.filter("NOT is_cancelled").join(
        cancelled_ids_df, "event_id", "left_semi"
    )
    # Caching gives Spark the size of the updates, so it can broadcast a small set without a shuffle.
    with cached(updates_df) as updates_df:
        dates_df = updates_df.select("event_date", lit(True).alias("hit"))
        dates_df = dates_df.union(inserts_df.select("event_date", lit(False)))
        affected_dates = dict(
            dates_df.groupBy("event_date").agg(F.max("hit")).collect()
        )
        output_df = flag_cancelled(inserts_df, cancelled_ids_df).coalesce(
            1 + input_row_count // MIN_ROWS_PER_TASK
        )
        if len(affected_dates) > MAX_DAYS_UNGROUPED:
            output_df = silver.regroup(output_df)
        if partitions_to_update := base.only(
            day for day, has_updates in affected_dates.items() if has_updates
        ):
            candidates_df, unaffected_df = split_by_candidate_ids(
                silver.read_partitions(partitions_to_update), updates_df
            )
            output_df = output_df.unionByName(
                flag_cancelled(candidates_df, updates_df)
            ).unionByName(unaffected_df)
        if partitions_to_copy := base.only(
            day for day, has_updates in affected_dates.items() if not has_updates
        ):
            output_df = output_df.unionByName(
                silver.read_partitions(partitions_to_copy)
            )
        with _merge_partitioning(
            silver,
            base,
            output_df,
            sum(partition.rows for partition in partitions_to_update),
        ):
            new_snapshot = Snapshot(
                partitions=base.overwritten(
                    silver.stage(output_df) if affected_dates else []
                )
            )
    report = MergeReport(
        inserted=new_snapshot.rows - base.rows,
        flagged=new_snapshot.flagged - base.flagged,
        total_rows=new_snapshot.rows,
        total_cancelled=new_snapshot.flagged,
    )
    version = silver.commit(
        base, "merge", new_snapshot.partitions, **asdict(report), **summary
    ).version
    log.info("silver version %d: %s", version, report)
    return report
