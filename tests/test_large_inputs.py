"""Tests that task counts scale with input size and that merges avoid reshuffling unchanged rows."""

from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import broadcast, col, expr, spark_partition_id, udf

from tests.building import make_cancel, make_df, collect_as_map, sale, setting, values
from tillhouse.jobs import bronze, marts, silver, upkeep
from tillhouse.jobs.dimensions import replace_dimensions
from tillhouse.jobs.silver import MergeReport
from tillhouse.operators import joins, profiles
from tillhouse.operators.cleaning import apply_corrections
from tillhouse.operators.joins import build_id_bitmaps, filter_by_id_bitmaps
from tillhouse.session import ROWS_PER_TASK_SETTING, bounded_tasks
from tillhouse.sources.storage import unique_name
from tillhouse.streaming.dedup import Deduplicator

SALES = [sale(number, at=number % 20) for number in range(60)]
ROWS_PER_TASK = 3
TASKS = len(SALES) // ROWS_PER_TASK


def max_stage_tasks(spark, action):
    """Run the action with a low rows-per-task limit and return its largest stage's task count."""
    sc, job_group = spark.sparkContext, unique_name()
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        with setting(spark, ROWS_PER_TASK_SETTING, str(ROWS_PER_TASK)):
            action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    tracker = sc.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stages = (
        tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds
    )
    return max(stage.numTasks for stage in stages if stage)


@contextmanager
def cleaned_ids():
    """Yield a list that is filled on exit with the event IDs last passed to `clean_rows`.

    These identify the raw rows that the merge shuffles with all their columns.
    """
    ids = []
    with patch.object(silver, "clean_rows", wraps=silver.clean_rows) as clean_rows_spy:
        yield ids
    ids += values(clean_rows_spy.call_args.args[0])


@contextmanager
def stored_ids_read(spark):
    """Yield an accumulator counting the event IDs that merges read from the table's files."""
    read_count = spark.sparkContext.accumulator(0)
    original_stored_near = silver._stored_near

    @udf("boolean")
    def count_read(event_id):
        read_count.add(1)
        return True

    def stored_near_spy(*args):
        return original_stored_near(*args).filter(count_read("event_id"))

    with patch.object(silver, "_stored_near", stored_near_spy):
        # Constraint propagation would copy the counting filter to the other side of each join.
        with setting(spark, "spark.sql.constraintPropagation.enabled", "false"):
            yield read_count


def test_merge_cleans_only_new_files_and_cancels(spark, house, stores):
    initial = [
        sale(1, at=1),
        sale(2, at=1),
        make_cancel(3, of=5, at=1),
        sale(4, at=1, product_id=None),
    ]
    silver.merge(house.silver, make_df(spark, initial), stores)
    with cleaned_ids() as ids:
        report = silver.merge(
            house.silver, make_df(spark, [*initial, sale(5, at=30)]), stores
        )
    assert ids == [3, 5]
    assert report == MergeReport(inserted=1, flagged=1, total_rows=3, total_cancelled=1)


def test_bounded_tasks_restores_config_after_overlapping_and_failing_contexts(spark):
    original_conf = spark.conf.getAll
    first_context = bounded_tasks(spark, rows=10**9)
    first_context.__enter__()
    with pytest.raises(OSError), bounded_tasks(spark, rows=2 * 10**9):
        first_context.__exit__(None, None, None)
        assert spark.conf.get("spark.sql.shuffle.partitions") == "2000"
        assert spark.conf.get("spark.sql.files.maxPartitionBytes") == "16000000"
        raise OSError
    assert spark.conf.getAll == original_conf


def test_merge_restarted_after_inserts_cleans_only_cancels(spark, house, stores):
    feed_df = make_df(spark, [sale(1), sale(2, at=30), make_cancel(3, of=2, at=30)])
    silver.merge(house.silver, feed_df, stores, apply_cancels=False)
    with cleaned_ids() as ids:
        assert silver.merge(house.silver, feed_df, stores) == MergeReport(0, 1, 2, 1)
    assert ids == [3]


def test_cancel_join_includes_only_stored_partitions_with_new_cancels(
    spark, house, stores
):
    silver.merge(house.silver, make_df(spark, [sale(1), sale(2, at=30)]), stores)
    with patch.object(
        silver, "flag_cancelled", wraps=silver.flag_cancelled
    ) as flag_spy:
        report = silver.merge(
            house.silver, make_df(spark, [sale(3), make_cancel(4, of=2)]), stores
        )
    assert values(flag_spy.call_args.args[0]) == [2]
    assert report == MergeReport(inserted=1, flagged=1, total_rows=3, total_cancelled=1)


@pytest.mark.usefixtures("either_join")
def test_uncancelled_rows_in_affected_partition_bypass_cancel_join(
    spark, house, stores
):
    silver.merge(house.silver, make_df(spark, SALES), stores)
    with patch.object(
        silver, "flag_cancelled", wraps=silver.flag_cancelled
    ) as flag_spy:
        report = silver.merge(
            house.silver, make_df(spark, [make_cancel(100, of=7)]), stores
        )
    assert values(flag_spy.call_args.args[0]) == [7]
    assert report == MergeReport(
        inserted=0, flagged=1, total_rows=60, total_cancelled=1
    )


def test_prefilter_collisions_do_not_drop_or_misflag_rows(spark, house, stores):
    silver.merge(house.silver, make_df(spark, [*SALES, make_cancel(100, of=3)]), stores)
    with patch.object(joins, "SIEVE_SLOTS", 4):
        silver.merge(
            house.silver,
            make_df(spark, [make_cancel(101, of=7), make_cancel(102, of=8)]),
            stores,
        )
    flags = collect_as_map(house.silver.read(), "event_id", "is_cancelled")
    assert flags == {event_id: event_id in (3, 7, 8) for event_id in range(len(SALES))}


def test_load_feed_skips_shuffle_when_output_files_are_large(spark, house):
    num_tasks = max(4, spark.sparkContext.defaultParallelism)
    num_hours = 5
    num_rows = num_tasks * num_hours * 25_000
    columns = {
        "event_id": col("id"),
        "file_hour": expr("file_hour + id % 5 * INTERVAL 1 HOUR"),
    }
    feed_df = spark.range(0, num_rows, 1, num_tasks).crossJoin(
        broadcast(make_df(spark, [sale(0)]))
    )
    with patch.object(
        house.bronze, "regroup", wraps=house.bronze.regroup
    ) as regroup_spy:
        loaded = bronze.load_feed(house.bronze, feed_df.withColumns(columns).drop("id"))
    assert (loaded.rows, len(loaded.partitions), regroup_spy.called) == (
        num_rows,
        num_hours,
        False,
    )


def test_rebuild_of_few_days_shuffles_once_and_scales_task_count(spark, house, stores):
    raw_df = make_df(spark, SALES)
    with patch.object(
        house.silver, "regroup", wraps=house.silver.regroup
    ) as regroup_spy:
        assert (
            max_stage_tasks(spark, lambda: silver.rebuild(house.silver, raw_df, stores))
            >= TASKS
        )
    assert not regroup_spy.called
    assert values(house.silver.read()) == values(raw_df)


@pytest.mark.usefixtures("either_join")
def test_bitmap_filter_selects_exactly_matching_ids(spark):
    ids = [-(2**63), -64, -1, 0, 63, 64, 2**63 - 1]
    df = make_df(spark, map(sale, [*ids, -65, -2, 1, 62, 127, 2**40]))
    assert (
        values(
            filter_by_id_bitmaps(
                df, build_id_bitmaps(make_df(spark, map(sale, ids * 2)))
            )
        )
        == ids
    )


def test_merging_corrections_skips_other_files_but_keeps_first_occurrences(
    spark, house, stores
):
    raw_df = make_df(
        spark, [sale(1, at=1), sale(2, at=2), sale(3, at=3), sale(4, at=4)]
    )
    silver.merge(house.silver, raw_df, stores)
    # Event 2 first arrived as a sale, so the later cancel with that ID is an ignored duplicate.
    corrections_df = make_df(
        spark, [make_cancel(2, of=1, at=4), make_cancel(6, of=3, at=4), sale(5, at=4)]
    )
    with cleaned_ids() as ids:
        silver.merge(house.silver, apply_corrections(raw_df, corrections_df), stores)
    assert ids == [2, 2, 5, 6]
    flags = collect_as_map(house.silver.read(), "event_id", "is_cancelled")
    assert flags == {1: False, 2: False, 3: True, 4: False, 5: False}


def test_compaction_sorts_rows_and_scales_task_count(spark, house, stores):
    silver.rebuild(house.silver, make_df(spark, SALES), stores)
    assert max_stage_tasks(spark, lambda: upkeep.compact(house.silver)) >= TASKS
    assert values(house.silver.read()) == list(range(len(SALES)))
    (folder,) = house.silver.paths(house.silver.snapshot().partitions)
    ids_by_file = [
        pq.read_table(file)["event_id"].to_pylist()
        for file in Path(folder).glob("*.parquet")
    ]
    assert [event_id for ids in sorted(ids_by_file) for event_id in ids] == list(
        range(len(SALES))
    )


def test_batch_deduplication_scales_task_count(spark, house):
    job = Deduplicator(house)
    assert (
        max_stage_tasks(spark, lambda: job(make_df(spark, SALES + SALES[:3]), "first"))
        >= TASKS
    )
    assert values(job.operations.read()) == list(range(len(SALES)))


def test_daily_revenue_refresh_scales_task_count(spark, house, stores):
    silver.rebuild(house.silver, make_df(spark, SALES), stores)
    assert (
        max_stage_tasks(spark, lambda: marts.refresh_daily_revenue(house, stores))
        >= TASKS
    )
    assert values(house.reporting.read(marts.DAILY_REVENUE), "receipts") == [len(SALES)]


def test_find_cross_file_duplicates_scales_task_count(spark):
    raw_df = make_df(spark, [*SALES, SALES[1], SALES[2], sale(2, at=2, file=3)])

    def check_duplicates():
        assert collect_as_map(
            profiles.find_cross_file_duplicates(raw_df), "event_id", "copies"
        ) == {2: 3}

    assert max_stage_tasks(spark, check_duplicates) >= TASKS


def test_incremental_merge_scales_task_count(spark, house, stores):
    batch_df = make_df(spark, [*SALES, make_cancel(100, of=1)])
    assert (
        max_stage_tasks(spark, lambda: silver.merge_increment(house, batch_df, stores))
        >= TASKS
    )
    assert (house.silver.snapshot().rows, house.silver.snapshot().flagged) == (
        len(SALES),
        1,
    )


def test_publish_mart_scales_task_count(spark, house, stores):
    replace_dimensions(house, stores=stores)
    silver.rebuild(house.silver, make_df(spark, SALES), stores)
    assert (
        max_stage_tasks(spark, lambda: marts.publish_mart(house, marts.AVERAGE_CHECK))
        >= TASKS
    )
    assert values(house.reporting.read(marts.AVERAGE_CHECK), "receipts") == [len(SALES)]


def test_initial_merge_scales_task_count_and_lists_all_files(spark, house, stores):
    raw_df = make_df(spark, SALES)
    assert (
        max_stage_tasks(spark, lambda: silver.merge(house.silver, raw_df, stores))
        >= TASKS
    )
    file_sizes = [
        file.stat().st_size for file in Path(house.root).glob("*/data/**/*.parquet")
    ]
    (partition,) = house.silver.partitions().collect()
    assert partition[1:] == (len(SALES), len(file_sizes), sum(file_sizes))


@pytest.mark.usefixtures("either_join")
def test_merge_joins_share_one_scan_of_stored_ids(spark, house, stores):
    raw_df = make_df(spark, SALES)
    silver.merge(house.silver, raw_df, stores)
    corrections_df = make_df(spark, [sale(-1, at=4), make_cancel(100, of=0, at=4)])
    with stored_ids_read(spark) as read_count:
        report = silver.merge(
            house.silver, apply_corrections(raw_df, corrections_df), stores
        )
    assert report == MergeReport(
        inserted=1, flagged=1, total_rows=61, total_cancelled=1
    )
    # One scan feeds the joins; the other identifies files that are already merged.
    assert read_count.value == 2 * len(SALES)


def test_replayed_increment_cleans_only_cancels_and_reads_stored_ids_once(
    spark, house, stores
):
    batch_df = make_df(spark, [*SALES, make_cancel(100, of=1), make_cancel(101, of=70)])
    silver.merge_increment(house, batch_df, stores)
    snapshot_before = house.silver.snapshot()
    with stored_ids_read(spark) as read_count, cleaned_ids() as ids:
        assert silver.merge_increment(house, batch_df, stores) == MergeReport(
            0, 0, len(SALES), 1
        )
    assert (ids, read_count.value) == ([100, 101], len(SALES))
    assert house.silver.snapshot().partitions == snapshot_before.partitions
    assert values(house.cancel_ledger.read()) == [1, 70, 100, 101]


def test_pending_cancel_applies_to_sale_in_skipped_file(spark, house, stores):
    silver.merge_increment(house, make_df(spark, [make_cancel(9, of=1)]), stores)
    late_df = make_df(spark, [sale(1, file=12)])
    silver.merge(house.silver, late_df, stores)
    assert silver.merge_increment(house, late_df, stores) == MergeReport(0, 1, 1, 1)


def test_densely_encoded_feed_is_partitioned_by_row_count(
    spark, house, stores, tmp_path
):
    rows_per_task = 400_000
    copies = 20_000
    path = tmp_path / "feed.parquet"
    duplicated_sales = (
        make_df(spark, SALES).toArrow().take(list(range(len(SALES))) * copies)
    )
    pq.write_table(duplicated_sales, path, row_group_size=50_000, compression="none")
    original_clean_rows = silver.clean_rows
    task_row_counts = []

    def clean_rows_spy(raw_df, *args):
        task_row_counts.extend(
            values(raw_df.groupBy(spark_partition_id()).count(), "count")
        )
        return original_clean_rows(raw_df, *args)

    original_max_bytes = spark.conf.get("spark.sql.files.maxPartitionBytes")
    with setting(spark, ROWS_PER_TASK_SETTING, str(rows_per_task)):
        with patch.object(silver, "clean_rows", clean_rows_spy):
            silver.merge(house.silver, spark.read.parquet(str(path)), stores)
    assert spark.conf.get("spark.sql.files.maxPartitionBytes") == original_max_bytes
    assert sum(task_row_counts) == len(duplicated_sales)
    assert max(task_row_counts) <= rows_per_task
    assert values(house.silver.partitions(), "record_count") == [len(SALES)]
