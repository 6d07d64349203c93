"""Test that plain Spark can read bronze and silver by catalog name after every change."""

from datetime import date
from unittest.mock import patch

import pytest

from tests.building import make_cancel, make_df, collect_as_map, sale, values
from tillhouse.jobs import bronze, silver
from tillhouse.lakehouse import Lakehouse
from tillhouse.plans.workspace import Workspace


def read_catalog_table(house, table_name):
    return house.spark.table(house.namespace.full_name(table_name))


def test_catalog_tables_reflect_loads_merges_and_rollbacks(spark, house, stores):
    for feed in ([sale(1), sale(2, at=30)], [sale(3), make_cancel(4, of=2, at=50)]):
        bronze.load_feed(house.bronze, make_df(spark, feed))
        silver.merge(house.silver, read_catalog_table(house, "sales_bronze"), stores)
    assert values(read_catalog_table(house, "sales_bronze")) == [2, 3, 4]
    flags = collect_as_map(
        read_catalog_table(house, "sales_silver"), "event_id", "is_cancelled"
    )
    assert flags == {1: False, 2: True, 3: False}
    house.bronze.rollback(1)
    assert values(read_catalog_table(house, "sales_bronze")) == [1, 2]


def test_partition_filter_prunes_other_partitions(spark, house, stores, tmp_path):
    silver.merge(house.silver, make_df(spark, [sale(1), sale(2, at=30)]), stores)
    # Corrupt the first day's partition so the query fails unless it is pruned.
    for file in tmp_path.rglob("event_date=2026-09-04/*.parquet"):
        file.write_text("not Parquet")
    silver_df = read_catalog_table(house, "sales_silver")
    assert values(silver_df.filter(silver_df["event_date"] == date(2026, 9, 5))) == [2]


def test_stale_or_new_catalog_syncs_to_latest_version(spark, house):
    bronze.load_feed(house.bronze, make_df(spark, [sale(1)]))
    with patch.object(house.bronze, "after_commit", []):
        bronze.load_feed(house.bronze, make_df(spark, [sale(2)]))
    bronze.load_feed(house.bronze, make_df(spark, [sale(3, at=11)]))
    assert values(read_catalog_table(house, "sales_bronze")) == [2, 3]

    spark.sql(f"DROP NAMESPACE {house.namespace.name} CASCADE")
    Lakehouse(spark, house.root, house.namespace.name).register_tables()
    assert values(read_catalog_table(house, "sales_bronze")) == [2, 3]
    assert read_catalog_table(house, "sales_silver").isEmpty()


def test_name_conflict_does_not_overwrite_existing_table_or_namespace(spark, house):
    house.namespace.create_table("sales_bronze", spark.range(0).schema)
    with pytest.raises(FileExistsError, match="another table"):
        house.register_tables()
    existing_name = house.namespace.name
    assert Workspace.in_namespace(spark, existing_name).namespace.name != existing_name
