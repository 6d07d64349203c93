"""Streaming deduplication of operations, with state bounded by the lateness horizon.

A row's *deadline* is the start of its event hour plus the horizon. Its id stays in state until a
file past that deadline arrives, so a batch reads only a few hours of ids however long the job runs.
Unlike ``dropDuplicatesWithinWatermark``, this keeps the row from the earliest file when duplicates
differ, and the output does not depend on micro-batch boundaries.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    greatest,
    inline,
    lit,
    make_dt_interval,
    struct,
)
from pyspark.sql.types import LongType, TimestampNTZType

from tillhouse.functions.clock import hour_start
from tillhouse.lakehouse import Lakehouse
from tillhouse.operators.cleaning import deduplicate_by_arrival
from tillhouse.operators.id_spread import IdDistribution
from tillhouse.schemas import FEED, TILL_FILE, build_schema
from tillhouse.session import bounded_tasks, cached, run_concurrently
from tillhouse.streaming.state import IdLog, Output, State

DEDUP_WINDOW_HOURS = 5

_STATE_SCHEMA = build_schema(event_id=LongType(), remembered_until=TimestampNTZType())


class Deduplicator:
    """Routes a feed arriving in file order to ``operations`` (deduplicated) and ``too_late``.

    Once its state expires, an id can be emitted again with a later timestamp. ``remember_all``
    prevents this, at the cost of keeping a log of all ids.
    """

    columns = tuple(FEED.names)

    def __init__(
        self,
        lakehouse: Lakehouse,
        horizon_hours: int = DEDUP_WINDOW_HOURS,
        remember_all: bool = False,
    ):
        self.operations = Output(lakehouse, "unique_operations", TILL_FILE)
        self.too_late = Output(lakehouse, "late_operations", FEED)
        self.recent_ids = State(lakehouse.table("recent_operation_ids", _STATE_SCHEMA))
        self._all_ids = IdLog(lakehouse, "all_operation_ids")
        self._deadline = hour_start("event_ts") + make_dt_interval(
            hours=lit(horizon_hours)
        )
        self._pass_on = self._pass_unseen if remember_all else self._pass_forgotten

    def __call__(self, batch: DataFrame, label: str) -> None:
        """Process a micro-batch. Rows with a null id or timestamp also go to ``too_late``."""
        is_on_time = (col("file_hour") <= self._deadline) & col("event_id").isNotNull()
        sessions = batch.sparkSession, self.recent_ids.table.spark
        state_row_count = self.recent_ids.before(label).rows
        with cached(batch), bounded_tasks(
            *sessions, rows=batch.count() + state_row_count
        ):
            run_concurrently(
                batch.sparkSession,
                lambda: self._pass_on(batch.filter(is_on_time), label),
                lambda: self.too_late.add(
                    batch.filter(~is_on_time.eqNullSafe(True)), label
                ),
            )

    def _pass_forgotten(self, df: DataFrame, label: str) -> None:
        state_df = self.recent_ids.read(label)
        # Duplicates within a file are identical, so each set holds at most one row per batch file.
        payload = struct(*(name for name in FEED.names if name != "event_id"))
        grouped_df = df.groupBy("event_id").agg(collect_set(payload).alias("copies"))
        window = Window.partitionBy("event_id").orderBy("file_hour")
        prev_deadline = F.max(self._deadline).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        deduped_df = (
            grouped_df.select("event_id", inline("copies"))
            .join(state_df, "event_id", "left")
            .withColumn(
                "repeat",
                greatest("remembered_until", prev_deadline) >= col("file_hour"),
            )
            .filter("repeat IS NOT TRUE")
        )
        is_expired = col("remembered_until") < df.agg(F.max("file_hour")).scalar()
        new_state_df = (
            state_df.union(df.select("event_id", self._deadline))
            .filter(~is_expired.eqNullSafe(True))
            .groupBy("event_id")
            .agg(F.max("remembered_until").alias("remembered_until"))
        )
        run_concurrently(
            df.sparkSession,
            lambda: self.operations.add(deduped_df, label),
            lambda: self.recent_ids.replace(new_state_df, label),
        )

    def _pass_unseen(self, df: DataFrame, label: str) -> None:
        id_distribution = IdDistribution.of(df)
        seen_df = self._all_ids.near(id_distribution, label)
        with cached(
            deduplicate_by_arrival(df).join(seen_df, "event_id", "left_anti")
        ) as new_df:
            self.operations.add(new_df, label)
            self._all_ids.add(new_df, id_distribution, label)
