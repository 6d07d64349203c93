"""Tests for atomic commits, history, time travel and rollback on Parquet."""

from pathlib import Path

import pytest

from tests.building import collect_as_map, collect_records, values
from tests.comparing import run_duckdb_query
from tillhouse.plans import merges
from tillhouse.sources.literals import create_literal_df
from tillhouse.sources.versioned import ConcurrentWriteError, VersionedTable


@pytest.fixture
def rows(spark):
    return lambda *pairs: create_literal_df(spark, pairs, "event_id long, shelf string")


@pytest.fixture
def open_table(spark, rows, tmp_path):
    return lambda: VersionedTable(
        spark, str(tmp_path), rows().schema, partition_by="shelf"
    )


def test_all_versions_stay_readable_and_rollback_creates_new_version(open_table, rows):
    table = open_table()
    assert not table.exists() and table.read().isEmpty() and table.history().isEmpty()
    table.append(rows((1, "a"), (2, "b"), (3, "b")))
    table.overwrite_partitions(table.stage(rows((4, "b"))))
    table.replace(rows((5, "c")))
    table.rollback(1)

    reader = open_table()
    ids_per_version = [values(reader.read(version)) for version in (4, 3, 2, 1, 0)]
    assert ids_per_version == [[1, 2, 3], [5], [1, 4], [1, 2, 3], []]
    history_cols = ("operation", "added_records", "deleted_records", "total_records")
    assert reader.history().orderBy("version").select(*history_cols).collect() == [
        ("append", 3, 0, 3),
        ("overwrite", 1, 2, 2),
        ("replace", 1, 2, 1),
        ("rollback", 3, 1, 3),
    ]
    with pytest.raises(ValueError, match="versions 0 to 4, not 5"):
        reader.read(5)


def test_append_is_not_idempotent_and_partition_values_round_trip(open_table, rows):
    partition_values = ["10:00", "a b+(c)", "x/y", "y%20", None]
    for _ in range(2):
        open_table().append(rows(*enumerate(partition_values)))
    assert values(open_table().read(), "shelf") == [
        value for value in partition_values for _ in range(2)
    ]


def test_conflicting_commit_fails_and_leaves_table_unchanged(open_table, rows):
    slow_writer = open_table()
    fast_writer = open_table()
    base_snapshot = slow_writer.snapshot()
    staged = slow_writer.stage(rows((1, "a")))
    assert fast_writer.read().isEmpty()
    fast_writer.append(rows((2, "a")))
    with pytest.raises(ConcurrentWriteError):
        slow_writer.commit(base_snapshot, "append", staged)
    assert values(slow_writer.read()) == [2]
    assert slow_writer.unused_folders(keep_versions=1) == [
        str(Path(slow_writer.paths(staged)[0]).parent)
    ]


def test_uncommitted_write_is_not_visible_to_readers(open_table, rows, tmp_path):
    writer, observed_states = open_table(), []
    writer.append(rows((1, "a"), (2, "b")))

    def record_state():
        observed_states.append(
            (len(list((tmp_path / "data").iterdir())), values(open_table().read()))
        )

    writer.before_commit.append(record_state)
    writer.after_commit.append(record_state)
    writer.replace(rows((3, "a"), (4, "b")))
    assert observed_states == [(2, [1, 2]), (2, [3, 4])]


def test_commit_log_is_plain_parquet_with_one_row_per_directory(
    spark, open_table, rows
):
    table = open_table()
    table.append(rows((1, "a"), (2, "b")))
    table.append(rows((3, "b")))
    commits_df = spark.read.parquet(table.folder.path("commits"))
    entries = sorted(commits_df.select("version", "partition", "rows").collect())
    assert entries == [(1, "a", 1), (1, "b", 1), (2, "a", 1), (2, "b", 2)]


def test_partition_stats_match_files_of_current_version(open_table, rows):
    table = open_table()
    table.append(rows((0, "a")))
    snapshot = table.replace(rows((1, "a"), (2, "a"), (3, "a")))
    files = Path(*table.paths(snapshot.partitions)).glob("*.parquet")
    sizes = [file.stat().st_size for file in files]
    expected_stats = {
        "record_count": 3,
        "file_count": len(sizes),
        "total_bytes": sum(sizes),
    }
    assert collect_records(table.partitions()) == [{"shelf": "a", **expected_stats}]


def test_silver_partition_inventory_matches_row_counts(spark, small_data):
    counts_sql = (
        f"SELECT event_date, count(*) FROM ({merges.SILVER_BUILD_SQL}) GROUP BY ALL"
    )
    expected = dict(
        zip(*run_duckdb_query(counts_sql, small_data).to_pydict().values(), strict=True)
    )
    inventory_df = merges.silver_partition_inventory(spark, small_data)
    assert collect_as_map(inventory_df, "event_date", "record_count") == expected
