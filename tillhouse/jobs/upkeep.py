"""Compact the silver table's completed date partitions.

Every merge leaves a few small files in each partition it touches, with a receipt's line items
spread across them. Sorting by ID co-locates those line items, which improves compression and lets
the marts aggregate most receipts map-side, before the shuffle.
"""

import logging
from dataclasses import replace
from datetime import date

from tillhouse.session import bounded_tasks
from tillhouse.sources.versioned import VersionedTable

log = logging.getLogger(__name__)

_SORT_COLUMNS = ("event_date", "event_id")


def compact(silver: VersionedTable, before: date = date.max) -> list[str]:
    """Compact partitions earlier than ``before`` that changed since their last compaction.

    Returns the compacted dates. Row contents are unchanged. IDs are unique, so range partitioning
    splits even the largest date partition evenly.
    """
    base = silver.snapshot()
    uncompacted = [
        p for p in base.partitions if not p.compacted and p.value < before.isoformat()
    ]
    if uncompacted:
        df = silver.read_partitions(uncompacted).repartitionByRange(*_SORT_COLUMNS)
        with bounded_tasks(silver.spark, rows=sum(p.rows for p in uncompacted)):
            staged = silver.stage(df.sortWithinPartitions(*_SORT_COLUMNS))
        compacted = base.overwritten(replace(p, compacted=True) for p in staged)
        version = silver.commit(base, "compact", compacted).version
        log.info("silver version %d: %d days compacted", version, len(uncompacted))
    return sorted(p.value for p in uncompacted)
