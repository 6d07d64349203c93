"""Silver merge tests: idempotency, parity of incremental and full loads, and failure recovery."""

from datetime import date
from pathlib import Path
from random import Random
from unittest.mock import patch

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import TaskContext
from pyspark.errors import AnalysisException
from pyspark.sql.functions import udf

from tests import brute_force
from tests.building import (
    STORE_ROWS,
    make_cancel,
    make_df,
    hour,
    collect_as_map,
    collect_records,
    sale,
    values,
)
from tests.comparing import run_duckdb_query
from tests.odd_data import random_feed_with_collisions
from tillhouse.jobs import bronze, silver, upkeep
from tillhouse.jobs.acceptance import run_incremental_checks
from tillhouse.jobs.dimensions import replace_dimensions
from tillhouse.jobs.silver import MergeReport
from tillhouse.lakehouse import Lakehouse
from tillhouse.operators.quality import DataQualityError
from tillhouse.plans import merges
from tillhouse.schemas import SILVER, STORES


def get_cancelled_flags(house):
    return collect_as_map(house.silver.read(), "event_id", "is_cancelled")


def changed_days(before, after):
    return {partition.value for partition in before.partitions ^ after.partitions}


@pytest.mark.usefixtures("either_join")
@settings(max_examples=2)
@given(seed=st.integers(), cut=st.integers(20, 50))
def test_incremental_merges_match_full_load(spark, house, stores, seed, cut):
    for table in (house.silver, house.cancel_ledger):
        table.rollback(0)
    feed = random_feed_with_collisions(Random(seed))
    first_batch = [row for row in feed if row["file_hour"] < hour(cut)]
    overlapping_batch = [row for row in feed if row["file_hour"] >= hour(cut - 8)]
    for batch in (first_batch, overlapping_batch):
        silver.merge_increment(house, make_df(spark, batch), stores)
    assert collect_records(
        house.silver.read(), "event_id"
    ) == brute_force.expected_silver_rows(feed)


@pytest.mark.usefixtures("either_join")
def test_merge_keeps_first_write_and_is_idempotent(spark, house, stores):
    silver.merge(
        house.silver, make_df(spark, [sale(1), sale(2), make_cancel(3, of=2)]), stores
    )
    corrected_df = make_df(
        spark, [sale(1, at=30, price_paid_kop=5), sale(2), sale(4, price_paid_kop=7)]
    )
    assert silver.merge(house.silver, corrected_df, stores) == MergeReport(1, 0, 3, 1)
    assert collect_as_map(house.silver.read(), "event_id", "price_paid_kop") == {
        1: 1000,
        2: 1000,
        4: 7,
    }

    before = house.silver.snapshot()
    assert silver.merge(house.silver, corrected_df, stores) == MergeReport(0, 0, 3, 1)
    assert house.silver.snapshot().partitions == before.partitions


def test_cancel_rewrites_only_partition_of_cancelled_sale(spark, house, stores):
    interleaved_sales = [sale(i, at=24 * (i % 3)) for i in range(9)]
    silver.merge(house.silver, make_df(spark, interleaved_sales), stores)
    before = house.silver.snapshot()
    report = silver.merge(
        house.silver, make_df(spark, [make_cancel(20, of=4, at=60)]), stores
    )
    assert report == MergeReport(inserted=0, flagged=1, total_rows=9, total_cancelled=1)
    assert changed_days(before, house.silver.snapshot()) == {"2026-09-05"}


def test_late_cancels_update_rows_written_by_full_merge(spark, house, stores):
    feed = [sale(i, at=24 * (i // 10)) for i in range(40)]
    silver.merge(house.silver, make_df(spark, feed), stores)
    for late_cancel in (
        make_cancel(101, of=5),
        make_cancel(102, of=35),
        make_cancel(103, of=6),
    ):
        feed.append(late_cancel)
        silver.merge_increment(house, make_df(spark, [late_cancel]), stores)
    assert values(house.silver.history(), "deleted_records") == [0, 10, 10, 10]
    reopened = Lakehouse(spark, house.root).silver
    assert collect_records(
        reopened.read(), "event_id"
    ) == brute_force.expected_silver_rows(feed)


def test_merge_skips_unrelated_data_despite_outlier_id(spark, house, stores):
    def merge_day(day_offset, sale_id):
        batch = [
            sale(sale_id, at=24 * day_offset),
            make_cancel(sale_id + 1, of=sale_id),
        ]
        return silver.merge_increment(house, make_df(spark, batch), stores)

    for day_offset, sale_id in enumerate((10**8, 2**62, 3 * 10**8)):
        merge_day(day_offset, sale_id)
    # Corrupt the Parquet data but keep the footers, so reading any existing row would fail.
    for file in Path(house.root).glob("*/data/**/*.parquet"):
        file.write_bytes(b"PAR1" + bytes(30) + file.read_bytes()[34:])
        file.with_name(f".{file.name}.crc").unlink()
    report = merge_day(3, 2 * 10**8)
    assert report == MergeReport(inserted=1, flagged=1, total_rows=4, total_cancelled=4)


@pytest.mark.usefixtures("either_join")
def test_merge_scans_input_once(spark, house, stores):
    rows_read = spark.sparkContext.accumulator(0)

    @udf("int")
    def count_reads(quantity):
        rows_read.add(1)
        return quantity

    for i in (1, 2):
        feed_df = make_df(spark, [sale(1), sale(10 * i), make_cancel(10 * i + 1, of=1)])
        silver.merge_increment(
            house, feed_df.withColumn("quantity", count_reads("quantity")), stores
        )
        assert rows_read.value == 3 * i


def test_pending_cancel_is_applied_after_failure_between_commits(spark, house, stores):
    batch_df = make_df(spark, [sale(1), make_cancel(3, of=2)])
    with patch.object(
        house.cancel_ledger, "commit", side_effect=OSError
    ), pytest.raises(OSError):
        silver.merge_increment(house, batch_df, stores)
    assert silver.merge_increment(house, batch_df, stores).inserted == 0
    silver.merge_increment(house, make_df(spark, [sale(2, file=40)]), stores)
    assert get_cancelled_flags(house) == {1: False, 2: True}


def test_task_retries_do_not_change_merge_result(spark, house, stores):
    @udf("long")
    def fail_first_attempt(quantity):
        if quantity == 3 and TaskContext.get().attemptNumber() == 0:
            raise OSError("the machine went away")
        return quantity

    feed = random_feed_with_collisions(Random(1))
    raw_df = make_df(spark, feed).withColumn(
        "quantity", fail_first_attempt("quantity").cast("int")
    )
    silver.merge_increment(house, raw_df, stores)
    assert collect_records(
        house.silver.read(), "event_id"
    ) == brute_force.expected_silver_rows(feed)


def test_merges_only_new_loads_and_splits_backlog_into_batches(spark, house, stores):
    replace_dimensions(house, stores=stores)
    backlog = [sale(1, at=1), make_cancel(2, of=4, at=2), sale(3, at=3), sale(4, at=3)]
    bronze.load_feed(house.bronze, make_df(spark, backlog))
    assert [
        report.inserted for report in silver.merge_new_loads(house, max_rows=2)
    ] == [1, 2]
    assert get_cancelled_flags(house) == {1: False, 3: False, 4: True}
    assert silver.merge_new_loads(house) == []


def test_interrupted_backlog_merge_resumes_and_includes_new_loads(spark, house, stores):
    replace_dimensions(house, stores=stores)
    snapshot = bronze.load_feed(
        house.bronze, make_df(spark, [sale(1, at=1), sale(2, at=2)])
    )
    second_hour_path = Path(house.bronze.paths(snapshot.partitions)[1])
    moved_path = second_hour_path.rename(second_hour_path.with_name("unreachable"))
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        silver.merge_new_loads(house, max_rows=1)

    moved_path.rename(second_hour_path)
    bronze.load_feed(house.bronze, make_df(spark, [sale(0, at=0)]))
    assert [
        report.inserted for report in silver.merge_new_loads(house, max_rows=1)
    ] == [1, 1]
    assert values(house.silver.read()) == [0, 1, 2]


def test_rows_are_skipped_until_store_exists_in_dimension(spark, house, stores):
    bronze.load_feed(house.bronze, make_df(spark, [sale(1), sale(2, store_id=50)]))
    with pytest.raises(FileNotFoundError, match="no store list"):
        silver.merge_new_loads(house)
    replace_dimensions(house, stores=stores)
    silver.merge_new_loads(house)
    assert values(house.silver.read()) == [1]

    replace_dimensions(
        house, stores=make_df(spark, [*STORE_ROWS, {"store_id": 50}], STORES)
    )
    silver.merge_new_loads(house, everything=True)
    assert values(house.silver.read()) == [1, 2]


def test_rebuild_drops_events_removed_by_corrected_file(spark, house, stores):
    replace_dimensions(house, stores=stores)
    original_feed = [sale(1), sale(2), make_cancel(3, of=1), make_cancel(4, of=5)]
    bronze.load_feed(house.bronze, make_df(spark, original_feed))
    silver.merge_new_loads(house)
    bronze.load_feed(house.bronze, make_df(spark, [sale(1)]))
    silver.rebuild_from_bronze(house)
    bronze.load_feed(house.bronze, make_df(spark, [sale(5, at=11)]))
    silver.merge_new_loads(house)
    assert get_cancelled_flags(house) == {1: False, 5: False}


@pytest.mark.parametrize(
    ("intruder", "check"),
    [
        (sale(1), "no_duplicates"),
        (make_cancel(2, of=1), "no_cancel_rows"),
        (sale(2, product_id=None), "no_broken_rows"),
    ],
)
def test_incremental_checks_keep_failing_while_invalid_row_remains(
    spark, house, stores, intruder, check
):
    silver_fields = {"is_cancelled": False, "event_date": date(2026, 9, 4)}
    silver.merge(
        house.silver, make_df(spark, [sale(1, at=30), sale(900, at=60)]), stores
    )
    assert [run_incremental_checks(house).row_count for _ in range(2)] == [2, 0]
    house.silver.append(make_df(spark, [intruder | silver_fields], SILVER))
    for _ in range(2):
        with pytest.raises(DataQualityError, match=f"silver fails {check}:"):
            run_incremental_checks(house)


def test_compaction_preserves_rows_and_skips_open_and_compacted_partitions(
    spark, house, stores
):
    feed = [sale(i, at=i) for i in range(60)] + [make_cancel(60, of=3)]
    silver.merge(house.silver, make_df(spark, feed), stores)
    assert upkeep.compact(house.silver, before=date(2026, 9, 6)) == [
        "2026-09-04",
        "2026-09-05",
    ]
    assert upkeep.compact(house.silver) == ["2026-09-06"]
    assert upkeep.compact(house.silver) == []
    assert values(house.silver.partitions(), "file_count") == [1, 1, 1]
    assert collect_records(
        house.silver.read(), "event_id"
    ) == brute_force.expected_silver_rows(feed)


def test_compaction_after_daily_merges_reduces_file_count_and_preserves_totals(
    spark, small_data
):
    totals_sql = f"""SELECT event_date, count(*), CAST(sum(price_paid_kop) AS BIGINT)
        FROM ({merges.SILVER_BUILD_SQL}) GROUP BY ALL ORDER BY ALL"""
    expected = list(zip(*run_duckdb_query(totals_sql, small_data).to_pydict().values()))
    daily_stats = (
        merges.silver_compaction(spark, small_data).orderBy("event_date").collect()
    )
    assert [
        (row.event_date, row.rows_before, row.paid_kop_before) for row in daily_stats
    ] == expected
    assert [
        (row.event_date, row.rows_after, row.paid_kop_after) for row in daily_stats
    ] == expected
    assert sum(row.files_after for row in daily_stats) < sum(
        row.files_before for row in daily_stats
    )
