"""Streaming matching of cancels to their sales.

A watermarked stream-stream join would drop the receipts of a till that was offline for a day.
Instead, both sides are persisted in a narrow event log, and each batch looks up only the ids it
references.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    col,
    explode,
    when,
)
from pyspark.sql.types import LongType

from tillhouse.functions.metrics import is_cancel
from tillhouse.lakehouse import Lakehouse
from tillhouse.operators.cleaning import (
    CANCEL_COLUMNS,
    CORE_COLUMNS,
    clean_rows,
    get_affected_ids,
)
from tillhouse.operators.id_spread import IdDistribution
from tillhouse.operators.links import filter_cancels_in_window
from tillhouse.schemas import build_schema, source_schema
from tillhouse.session import cached, run_concurrently
from tillhouse.streaming.state import IdLog, Output

CANCEL_PAIRS_SCHEMA = build_schema(
    cancel_event_id=LongType(),
    sale_event_id=LongType(),
    store_id=LongType(),
    price_paid_kop=LongType(),
    delay_ms=LongType(),
)

_EVENT_LOG_SCHEMA = source_schema(
    "event_id", "event_ts", "store_id", "price_paid_kop", *CANCEL_COLUMNS
)


class CancelMatcher:
    """Appends each cancel-sale pair to ``pairs`` once, in the batch that completes the pair."""

    columns = CORE_COLUMNS

    def __init__(self, lakehouse: Lakehouse, stores: DataFrame):
        self.pairs = Output(lakehouse, "cancel_pairs", CANCEL_PAIRS_SCHEMA)
        self._log = IdLog(
            lakehouse,
            "cancel_pairs_log",
            build_schema(_EVENT_LOG_SCHEMA, key=LongType()),
            "key",
        )
        self._stores = stores

    def __call__(self, batch: DataFrame, label: str) -> None:
        """Process a micro-batch. Rows are logged by event id, and cancels also by their sale id."""
        with cached(
            clean_rows(batch, self._stores, _EVENT_LOG_SCHEMA.names)
        ) as clean_df:
            id_distribution = IdDistribution.of(get_affected_ids(clean_df))
            logged_df = self._log.near(id_distribution, label)
            seen_df = logged_df.filter("key = event_id").drop("key")
            pending_cancels_df = logged_df.filter("key <> event_id").drop("key")
            new_df = clean_df.join(seen_df, "event_id", "left_anti")
            new_cancel_pairs_df = filter_cancels_in_window(
                new_df.filter(is_cancel()), new_df.unionByName(seen_df)
            )
            pairs_df = new_cancel_pairs_df.union(
                filter_cancels_in_window(pending_cancels_df, new_df)
            )
            keys = array("event_id", when(is_cancel(), col("ref_event_id")))
            entries_df = new_df.withColumn(
                "key", explode(array_distinct(array_compact(keys)))
            )
            run_concurrently(
                batch.sparkSession,
                lambda: self.pairs.add(pairs_df.hint("rebalance"), label),
                lambda: self._log.add(entries_df, id_distribution, label),
            )
