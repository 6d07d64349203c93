"""Tests that streaming jobs neither drop nor duplicate records across batch boundaries."""

from unittest.mock import patch

import pytest

from tests.building import (
    make_cancel,
    make_df,
    hour,
    sale,
    values,
)
from tillhouse.jobs.dimensions import replace_dimensions
from tillhouse.jobs.marts import DAILY_REVENUE
from tillhouse.operators.id_spread import ID_BLOCK_BITS
from tillhouse.sources.versioned import VersionedTable
from tillhouse.streaming.cancels import CancelMatcher
from tillhouse.streaming.dedup import Deduplicator


@pytest.mark.parametrize("cut", [11, 16, 99])
@pytest.mark.parametrize("remember_all", [False, True])
def test_dedup_evicts_id_after_all_occurrences_expire(spark, house, remember_all, cut):
    job = Deduplicator(house, remember_all=remember_all)
    # The second copy of ID 1 is dropped but extends the TTL, so the third is also a duplicate.
    feed = [
        sale(1, at=10),
        sale(2, at=10),
        sale(1, at=15),
        sale(2, at=16),
        sale(1, at=20),
    ]
    job(make_df(spark, [row for row in feed if row["file_hour"] < hour(cut)]), "first")
    job(
        make_df(spark, [row for row in feed if row["file_hour"] >= hour(cut)]), "second"
    )
    job(make_df(spark, [sale(3, at=22)]), "third")
    assert values(job.operations.read()) == (
        [1, 2, 3] if remember_all else [1, 2, 2, 3]
    )
    assert values(job.recent_ids.table.read()) == ([] if remember_all else [1, 3])


@pytest.mark.parametrize("handler", [CancelMatcher])
def test_files_read_per_batch_do_not_grow_with_history(spark, house, stores, handler):
    job = handler(house, stores)
    files_per_batch = []
    original_read = VersionedTable.read_partitions

    def read_and_track_files(table, partitions):
        df = original_read(table, partitions)
        files_per_batch[-1].extend(df.inputFiles())
        return df

    with patch.object(VersionedTable, "read_partitions", read_and_track_files):
        for i in range(10):
            files_per_batch.append([])
            sale_id = (i // 4 << ID_BLOCK_BITS) + 2 * i
            job(
                make_df(spark, [sale(sale_id), make_cancel(sale_id + 1, of=sale_id)]),
                f"batch {i}",
            )
    assert 0 < max(map(len, files_per_batch)) == len(files_per_batch[1])
