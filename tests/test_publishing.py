"""Tests for publishing to a database, Parquet tables and versioned outputs (editions)."""

from datetime import date
from decimal import Decimal
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.sql.functions import lit
from pyspark.sql.readwriter import DataFrameWriter

from tests.building import (
    make_cancel,
    make_df,
    collect_as_map,
    sale,
    values,
    write_lines,
)
from tillhouse.jobs import marts, silver
from tillhouse.sources.editions import Publisher, get_current_edition
from tillhouse.sources.literals import create_literal_df, to_pandas
from tillhouse.sources.reporting import JDBC_SETTINGS_PREFIX, ReportingDatabase
from tillhouse.sources.storage import unique_name

SCHEMA = "day date, name string, amount decimal(18,2), rank int, known boolean"
ROWS = [
    (
        date(2026, 9, 4),
        "Юг, \"é\" 'x' " * 200,
        Decimal("-9999999999999999.99"),
        1,
        True,
    ),
    (None, None, None, 2, None),
]


@pytest.fixture
def database(spark):
    return ReportingDatabase.embedded(spark, f"{unique_name()}_")


@pytest.fixture(params=["database", "parquet"])
def reporting(request, database, house):
    return database if request.param == "database" else house.results


def test_replace_is_idempotent_and_append_is_not(spark, reporting):
    mart_df = create_literal_df(spark, ROWS, SCHEMA)
    assert [reporting.replace("mart", mart_df) for _ in range(2)] == [2, 2]
    assert reporting.read("mart").dtypes == mart_df.dtypes
    assert reporting.read("mart").orderBy("rank").collect() == ROWS
    assert reporting.append("mart", mart_df) == 2
    assert values(reporting.read("mart"), "rank") == [1, 1, 2, 2]
    assert (
        reporting.replace("mart", mart_df.limit(0))
        == reporting.read("mart").count()
        == 0
    )


def test_failed_replace_preserves_published_rows(spark, reporting):
    reporting.replace("mart", spark.range(3))
    failing_df = spark.range(9).where("assert_true(id < 8, 'out of luck') IS NULL")
    with pytest.raises(Exception, match="out of luck"):
        reporting.replace("mart", failing_df)
    assert values(reporting.read("mart"), "id") == [0, 1, 2]


def test_database_replace_preserves_schema_and_rolls_back_failed_insert(
    spark, database
):
    database.replace("mart", spark.range(3).withColumn("note", lit(1)))
    database.replace("mart", spark.range(2))
    assert database.read("mart").columns == ["id", "note"]
    with pytest.raises(Exception, match="unheard_of"):
        database.replace("mart", spark.range(1).withColumn("unheard_of", lit(1)))
    assert values(database.read("mart"), "id") == [0, 1]


def test_task_retry_after_commit_does_not_duplicate_rows(spark, database):
    original_jdbc = DataFrameWriter.jdbc
    retries = [True]

    def write_with_one_retry(writer, url, table, mode, properties):
        for _ in range(2 if mode == "append" and retries and retries.pop() else 1):
            original_jdbc(writer, url, table, mode, properties)

    with patch.object(DataFrameWriter, "jdbc", write_with_one_retry):
        assert database.replace("mart", spark.range(3)) == 3
    assert not retries and values(database.read("mart"), "id") == [0, 1, 2]


def test_session_config_selects_reporting_database(spark, house, database):
    url = f"jdbc:derby:memory:{unique_name()};create=true"
    spark.conf.set(f"{JDBC_SETTINGS_PREFIX}url", url)
    try:
        house.reporting.replace("mart", spark.range(2))
    finally:
        spark.conf.unset(f"{JDBC_SETTINGS_PREFIX}url")
    assert values(spark.read.jdbc(url, "mart"), "id") == [0, 1]


def test_refresh_recomputes_only_changed_days(spark, house, stores):
    silver.merge(house.silver, make_df(spark, [sale(1, at=1), sale(2, at=25)]), stores)
    assert marts.refresh_daily_revenue(house, stores).days == [
        "2026-09-04",
        "2026-09-05",
    ]
    silver.merge(house.silver, make_df(spark, [make_cancel(3, of=1, at=50)]), stores)
    assert marts.refresh_daily_revenue(house, stores).days == ["2026-09-04"]
    assert marts.refresh_daily_revenue(house, stores) == marts.RefreshResult(
        days=[], rows=2
    )
    published = collect_as_map(
        house.reporting.read(marts.DAILY_REVENUE), "event_date", "revenue_rub"
    )
    assert published == {date(2026, 9, 4): 0, date(2026, 9, 5): 10}


def test_store_region_change_updates_historical_rows(spark, house, stores):
    silver.merge(house.silver, make_df(spark, [sale(1, at=1), sale(2, at=25)]), stores)
    marts.refresh_daily_revenue(house, stores)
    marts.refresh_daily_revenue(house, stores.replace("North", "West"))
    assert values(house.reporting.read(marts.DAILY_REVENUE), "region") == [
        "West",
        "West",
    ]


def test_partially_written_edition_never_becomes_current(spark, tmp_path):
    def fail_mid_write(folder):
        write_lines(Path(folder, "half"), [])
        raise OSError

    with pytest.raises(FileNotFoundError):
        get_current_edition(spark, str(tmp_path))
    published_edition = Publisher(spark).publish(str(tmp_path), lambda folder: None)
    with pytest.raises(OSError):
        Publisher(spark).publish(str(tmp_path), fail_mid_write)
    assert get_current_edition(spark, str(tmp_path)) == published_edition


def test_publisher_deletes_only_its_own_editions(spark, tmp_path):
    previous_publisher = Publisher(spark)
    current_publisher = Publisher(spark)
    publishers = (previous_publisher, current_publisher, current_publisher)
    editions = [
        publisher.publish(str(tmp_path), lambda folder: None)
        for publisher in publishers
    ]
    assert [Path(edition).exists() for edition in editions] == [True, False, True]
    assert get_current_edition(spark, str(tmp_path)) == editions[-1]


def test_to_pandas_raises_instead_of_truncating_above_max_rows(spark):
    assert to_pandas(spark.range(3), max_rows=3).id.tolist() == [0, 1, 2]
    with pytest.raises(ValueError, match="more than 3 rows"):
        to_pandas(spark.range(4), max_rows=3)
