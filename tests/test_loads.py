"""Tests for hourly CSV loads, corrections, dimensions, exports and the end-to-end pipeline."""

import os
from datetime import date
from decimal import Decimal
from pathlib import Path
from unittest.mock import patch

import pytest

from tests.building import (
    HEADER,
    make_cancel,
    csv_line,
    file_name,
    hour,
    write_landing_file,
    write_dimension_files,
    collect_as_map,
    collect_records,
    make_refund,
    sale,
    setting,
    values,
    write_lines,
)
from tillhouse.jobs import bronze, chain, dimensions, export, health
from tillhouse.jobs.marts import DAILY_REVENUE
from tillhouse.lakehouse import Lakehouse
from tillhouse.operators.cleaning import deduplicate_by_arrival
from tillhouse.plans import loads
from tillhouse.plans.workspace import Workspace
from tillhouse.schemas import FEED
from tillhouse.sources.csv_files import list_landing, read_till_files
from tillhouse.sources.storage import Folder


@pytest.fixture
def landing(tmp_path):
    return tmp_path / "sales_landing"


def test_reload_overwrites_only_target_hour(house, landing):
    late_sale = sale(2, at=3, file=48, customer_id=7)
    write_landing_file(landing, 47, [sale(1, at=47)])
    write_landing_file(landing, 48, [late_sale, late_sale])
    row_counts = [
        bronze.load_hour(house.bronze, str(landing), hour(n)) for n in (47, 48, 48)
    ]
    assert row_counts == [1, 2, 2]
    df = house.bronze.read()
    assert collect_records(df.select(FEED.names), "event_id") == [
        sale(1, at=47),
        late_sale,
        late_sale,
    ]
    assert values(df, "source_file") == [file_name(47), file_name(48), file_name(48)]
    assert None not in values(df, "loaded_at")


def test_load_hour_ignores_partially_written_file(house, landing):
    write_lines(landing / f"{file_name(1)}.tmp", [HEADER, csv_line(sale(1))])
    with pytest.raises(FileNotFoundError, match="2026-09-04T01"):
        bronze.load_hour(house.bronze, str(landing), hour(1))


def test_failed_strict_load_leaves_partition_unchanged(house, landing):
    bronze.load_hour(
        house.bronze, write_landing_file(landing, 1, [sale(1)]), hour(1), strict=True
    )
    write_landing_file(landing, 1, [sale(2), sale(3, price_paid_kop=-1)])
    with pytest.raises(Exception, match="breaks the rule price_paid_kop >= 0"):
        bronze.load_hour(house.bronze, str(landing), hour(1), strict=True)
    assert values(house.bronze.read()) == [1]


def test_resumed_backfill_loads_only_pending_hours(house, landing):
    for hour_offset, rows in {0: [sale(1)], 1: [], 3: [sale(3)], 4: [sale(4)]}.items():
        write_landing_file(landing, hour_offset, rows)
    assert bronze.backfill(house.bronze, str(landing), hour(0), hour(2)) == [
        hour(0),
        hour(1),
    ]
    write_landing_file(landing, 2, [sale(2)])
    loaded_hours = bronze.backfill(house.bronze, str(landing), hours_per_commit=2)
    assert loaded_hours == [hour(2), hour(3), hour(4)]
    assert bronze.backfill(house.bronze, str(landing)) == []
    assert values(house.bronze.read()) == [1, 2, 3, 4]
    assert house.bronze.snapshot().version == 3


def test_empty_correction_file_clears_its_partition(house, landing):
    for n in range(3):
        write_landing_file(landing, n, [sale(n)])
    bronze.backfill(house.bronze, str(landing))
    write_landing_file(landing, 0, [], delivery=2)
    write_landing_file(landing, 1, [sale(20)], delivery=2)
    write_landing_file(landing, 1, [sale(100)], delivery=10)
    assert bronze.reload_redelivered(house.bronze, str(landing)) == [hour(0), hour(1)]
    assert values(house.bronze.read()) == [2, 100]


def test_large_file_is_split_across_tasks_and_preserves_line_order(spark, landing):
    write_landing_file(
        landing, 1, [sale(line % 700, price_paid_kop=line) for line in range(2000)]
    )
    with setting(spark, "spark.sql.files.maxPartitionBytes", "16k"):
        feed_df = read_till_files(spark, list_landing(spark, str(landing)))
        task_row_counts = values(health.rows_per_task(feed_df), "row_count")
        deduplicated_prices = values(deduplicate_by_arrival(feed_df), "price_paid_kop")
    assert len(task_row_counts) > 5 and sum(task_row_counts) == 2000
    assert deduplicated_prices == list(range(700))


def test_load_dimensions_overwrites_tables_and_unescapes_quotes(house, stores, landing):
    dimensions.replace_dimensions(house, stores=stores)
    old_snapshot_df = house.dimensions["stores"].read()
    counts = dimensions.load_dimensions(house, write_dimension_files(landing))
    assert counts == {"stores": 5, "categories": 2, "products": 3}
    names = {1: 'Mill, "Old"', 2: "back\\slash", 3: "Пристань"}
    assert collect_as_map(house.dimension("stores"), "store_id", "store_name") == names
    assert values(old_snapshot_df, "store_id") == [1, 2, 3, 4]


def test_catalog_reflects_each_dimension_load(spark, house, stores):
    for count in (0, 4, 2, 0):
        dimensions.replace_dimensions(house, stores=stores.limit(count))
        assert spark.table(house.namespace.full_name("stores")).count() == count


def test_catalog_resolves_relative_lakehouse_root(spark, house, stores):
    relative_lakehouse = Lakehouse(
        spark, os.path.relpath(house.root), house.namespace.name
    )
    dimensions.replace_dimensions(relative_lakehouse, stores=stores)
    assert spark.table(relative_lakehouse.namespace.full_name("stores")).count() == 4


def test_load_dimensions_writes_nothing_when_files_are_missing(house, landing):
    write_lines(landing / "stores.csv", ["1,Mill"])
    with pytest.raises(FileNotFoundError, match="categories.csv, products.csv"):
        dimensions.load_dimensions(house, str(landing))
    assert not house.dimensions["stores"].exists()


def test_export_reproduces_source_lines_and_rerun_replaces_output(
    spark, landing, tmp_path
):
    rows = [
        sale(1, at=48.5, payment_method=' "odd\\" '),
        sale(2, customer_id=5, product_id=None),
    ]
    write_landing_file(landing, 1, [sale(9)])
    target = str(tmp_path / "export")
    export.export_days(spark, write_landing_file(landing, 48, rows), target)
    output_dir = export.export_days(
        spark, write_landing_file(landing, 1, [], delivery=2), target
    )
    (file,) = Path(output_dir).glob("*/*.csv")
    assert file.read_text().splitlines() == [HEADER, *map(csv_line, rows)]
    assert (
        values(export.read_export(spark, target), "file_date") == [date(2026, 9, 6)] * 2
    )


@pytest.mark.parametrize("failing_stage", ["merge_new_loads", "refresh_daily_revenue"])
def test_pipeline_resumes_after_stage_failure(house, landing, tmp_path, failing_stage):
    write_landing_file(
        landing,
        10,
        [sale(1), sale(2), sale(3), make_refund(4, of=None, price_paid_kop=1)],
    )
    landing_dirs = write_dimension_files(tmp_path / "lists"), write_landing_file(
        landing, 11, [sale(1), make_cancel(5, of=2)]
    )
    with patch.object(chain, failing_stage, side_effect=OSError), pytest.raises(
        OSError
    ):
        chain.run_revenue_pipeline(house, *landing_dirs)
    assert chain.run_revenue_pipeline(house, *landing_dirs) == 1
    mart_df = house.reporting.read(DAILY_REVENUE)
    assert mart_df.collect() == [(date(2026, 9, 4), "North", Decimal("19.99"), 2)]
    assert house.bronze.snapshot().version == house.silver.snapshot().version == 1


def test_rollback_persists_across_scheduled_runs_until_new_delivery(
    house, landing, tmp_path
):
    landing_dirs = write_dimension_files(tmp_path / "lists"), write_landing_file(
        landing, 10, [sale(1)]
    )
    bronze.backfill(house.bronze, str(landing))
    write_landing_file(landing, 10, [sale(2)], delivery=2)
    bronze.reload_redelivered(house.bronze, write_landing_file(landing, 11, [sale(3)]))
    bronze.backfill(house.bronze, str(landing))
    house.bronze.rollback(1)
    assert bronze.backfill(house.bronze, str(landing)) == []
    chain.run_revenue_pipeline(house, *landing_dirs)
    assert values(house.bronze.read()) == values(house.silver.read()) == [1]

    write_landing_file(landing, 10, [sale(4)], delivery=3)
    chain.run_revenue_pipeline(house, *landing_dirs)
    assert values(house.bronze.read()) == [4]


def test_file_overwritten_in_place_is_reloaded_once(house, landing):
    write_landing_file(landing, 1, [sale(1)])
    bronze.backfill(house.bronze, write_landing_file(landing, 2, [sale(2)]))
    assert bronze.reload_redelivered(
        house.bronze, write_landing_file(landing, 2, [sale(3)])
    ) == [hour(2)]
    assert bronze.reload_redelivered(house.bronze, str(landing)) == []
    assert values(house.bronze.read()) == [1, 3]


def test_dropping_run_log_deletes_rows_and_files(spark):
    workspace = Workspace(spark)
    health.record_run(workspace, spark.range(3))
    folder = Folder(spark, workspace.path(f"catalog/{health.RUN_LOG_TABLE}"))
    assert folder.names()
    workspace.drop_table(health.RUN_LOG_TABLE)
    assert not folder.exists()
    health.record_run(workspace, spark.range(5))
    assert values(health.read_run_log(workspace), "rows_counted") == [5]


def test_each_partition_reports_its_row_count(spark, small_data):
    total = spark.read.parquet(f"{small_data}/till_operations.parquet").count()
    rows = collect_records(loads.rows_per_partition(spark, small_data), "partition_no")
    assert [row["partition_no"] for row in rows] == list(range(8))
    assert sum(row["row_count"] for row in rows) == total
    for row in rows:
        assert total / 16 <= row["row_count"] <= total / 4
        assert row["worker"] and row["worker_rows"] == row["total_rows"] == total
    assert health.rows_per_worker(spark.range(0), 8).isEmpty()
