"""End-to-end CLI tests covering scheduler and analyst workflows."""

import re
from pathlib import Path

import pytest

from tests.building import (
    make_cancel,
    make_df,
    write_landing_file,
    write_dimension_files,
    sale,
    values,
)
from tillhouse import cli


@pytest.fixture
def run(spark, tmp_path, capsys):
    def run_command(*args):
        parsed_args = cli.build_parser().parse_args(
            ["--root", str(tmp_path / "house"), *args]
        )
        cli.execute(spark, parsed_args)
        return re.sub(r"\| +", "|", capsys.readouterr().out.strip())

    yield run_command
    spark.sql("DROP NAMESPACE IF EXISTS retail CASCADE")


@pytest.fixture
def landing(run, tmp_path):
    assert "'stores': 5" in run(
        "load-dimensions", write_dimension_files(tmp_path / "lists")
    )
    write_landing_file(
        tmp_path / "tills",
        10,
        [sale(1), sale(1), sale(2, quantity=None), sale(3, store_id=2)],
    )
    return write_landing_file(
        tmp_path / "tills",
        30,
        [make_cancel(4, of=1), sale(5, at=30, price_paid_kop=50)],
    )


def test_pipeline_builds_marts_reports_and_segments_from_files(
    spark, run, landing, tmp_path
):
    assert run("load-hour", landing, "2026-09-04T10", "--strict") == "4 rows stored"
    assert run("backfill", landing) == "1 hours loaded"
    assert "inserted=4, flagged=1" in run("merge")
    assert run("merge") == "nothing new to merge"
    assert "'cancels_applied': True" in run("check")
    assert "'mart_daily_revenue': 3" in run("publish")
    assert run("compact", "--before", "2026-09-05") == "1 days compacted"
    assert "|2026-09-04|3|1|" in run("partitions", "silver")
    assert "|3050|" in run("sql", "SELECT sum(price_paid_kop) FROM sales_silver")
    assert "hypermarkets" in run("segment", "--model-date", "2026-09-07", "--k", "2")
    assert "|NULL|NULL|" in run("report", "user_function_column")

    output_path = str(tmp_path / "receipts")
    run("--output", output_path, "report", "receipt_dataset", "--day", "2026-09-04")
    assert values(spark.read.parquet(output_path), "receipt_id") == [2, 3]


def test_correction_is_loaded_applied_and_rolled_back(run, landing):
    run("stream-files", landing)
    write_landing_file(Path(landing), 30, [], delivery=2)
    assert run("reload", landing) == "1 hours reloaded"
    assert run("rebuild") == "3 rows stored"
    assert run("rollback", "1") == "6 rows stored"
    assert "rollback" in run("history", "bronze")
    assert "CANCEL" in run("read", "bronze")
    assert "CANCEL" not in run("read", "bronze", "--version", "2")


def test_health_journal_persists_after_catalog_entry_is_dropped(spark, run, landing):
    run("backfill", landing)
    run("health-check")
    spark.sql("ALTER TABLE retail.run_journal SET LOCATION 'forgotten'")
    spark.sql("DROP TABLE retail.run_journal")
    run("health-check")
    assert values(spark.table("retail.run_journal"), "rows_counted") == [6, 6]


def test_stream_feed_resumes_from_checkpoint(spark, run, landing, tmp_path):
    input_dir = str(tmp_path / "inbox")
    make_df(spark, [sale(1), sale(2)]).write.parquet(input_dir)
    for _ in range(2):
        run("stream-feed", "silver", input_dir)
    assert run("history", "silver").count("merge") == 1


def test_invalid_arguments_fail_before_execution(run):
    with pytest.raises(SystemExit):
        run("segment")
    with pytest.raises(SystemExit, match="takes no --day"):
        run("report", "sales_by_hour", "--day", "2026-09-04")
    assert "sales_by_hour: The daily cycle" in run("reports")


def test_preview_is_read_only_and_marts_reconcile(run, landing, tmp_path):
    run("backfill", landing)
    run("merge")
    assert "added" not in run("preview-dimensions", str(tmp_path / "lists"))
    reconcile_output = run("reconcile")
    assert "|true|true|" in reconcile_output and "false" not in reconcile_output
    assert "|4|" in run("sql", "SELECT count(*) FROM retail.sales_silver")
