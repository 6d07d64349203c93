"""Hourly window aggregation per store. Each window is written once, when its totals are final.

This is the append-only counterpart of ``hourly``, which updates its totals indefinitely. A window
closes when a file arrives whose hour is more than the lateness horizon after it. Progress follows
file hours rather than an event-time watermark, so a till with a fast clock cannot close windows.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import LongType, StructType

from tillhouse.functions.clock import timestamp_ntz_lit
from tillhouse.functions.metrics import late_hours
from tillhouse.lakehouse import Lakehouse
from tillhouse.operators.cleaning import (
    CORE_COLUMNS,
    deduplicate_by_arrival,
    filter_valid_rows,
)
from tillhouse.operators.id_spread import IdDistribution
from tillhouse.schemas import FEED, build_schema
from tillhouse.session import cached, run_concurrently
from tillhouse.streaming.dedup import DEDUP_WINDOW_HOURS
from tillhouse.streaming.hourly import COUNTED_COLUMNS, TOTALS, added_up
from tillhouse.streaming.state import IdLog, Output, State

STORE_HOURS_SCHEMA = build_schema(TOTALS, store_id=LongType())
_LATE_ROWS_SCHEMA = StructType([FEED[name] for name in CORE_COLUMNS])


class HourlyWindowAggregator:
    """Aggregates valid, deduplicated rows and appends each store-hour to ``closed`` once.

    Deduplication keeps the first arrival. A row timestamped later than its file counts toward its
    event hour. Valid rows arriving past the horizon or after their window closed go to ``too_late``.
    """

    columns = CORE_COLUMNS

    def __init__(
        self,
        lakehouse: Lakehouse,
        stores: DataFrame,
        horizon_hours: int = DEDUP_WINDOW_HOURS,
    ):
        self.closed = Output(lakehouse, "closed_store_hours", STORE_HOURS_SCHEMA)
        self.too_late = Output(lakehouse, "closed_hours_late", _LATE_ROWS_SCHEMA)
        self._open = State(lakehouse.table("open_store_hours", STORE_HOURS_SCHEMA))
        self._counted = IdLog(lakehouse, "closed_hours_ids")
        self._stores = stores
        self._horizon_hours = horizon_hours

    def __call__(self, batch: DataFrame, label: str) -> None:
        """Process a micro-batch."""
        stored_cutoff = self._open.before(label).summary.get("open_from")
        prev_cutoff = (
            datetime.fromisoformat(stored_cutoff) if stored_cutoff else datetime.min
        )
        is_on_time = (late_hours() <= self._horizon_hours) & _is_at_or_after(
            "event_ts", prev_cutoff
        )
        with cached(filter_valid_rows(batch, self._stores)) as valid_df:
            cutoff = prev_cutoff
            if max_file_hour := valid_df.agg(F.max("file_hour")).first()[0]:
                cutoff = max(
                    cutoff, max_file_hour - timedelta(hours=self._horizon_hours)
                )
            id_distribution = IdDistribution.of(valid_df)
            is_open = _is_at_or_after("hour_start", cutoff)
            deduped_df = deduplicate_by_arrival(
                valid_df.filter(is_on_time), [*COUNTED_COLUMNS, "store_id"]
            )
            new_df = deduped_df.join(
                self._counted.near(id_distribution, label), "event_id", "left_anti"
            )
            with cached(
                added_up(self._open.read(label), new_df, "store_id")
            ) as totals_df:
                run_concurrently(
                    batch.sparkSession,
                    lambda: self.closed.add(
                        totals_df.filter(~is_open).hint("rebalance"), label
                    ),
                    lambda: self.too_late.add(
                        valid_df.filter(~is_on_time.eqNullSafe(True)), label
                    ),
                    lambda: self._open.replace(
                        totals_df.filter(is_open), label, open_from=cutoff
                    ),
                    lambda: self._counted.add(new_df, id_distribution, label),
                )


def _is_at_or_after(timestamp_col: str, cutoff: datetime) -> Column:
    return col(timestamp_col) >= timestamp_ntz_lit(cutoff)
