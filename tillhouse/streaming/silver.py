"""Streaming micro-batch handlers that maintain the silver layer and the daily revenue mart."""

from pyspark.sql import DataFrame

from tillhouse.jobs.acceptance import run_incremental_checks
from tillhouse.jobs.marts import refresh_daily_revenue
from tillhouse.jobs.silver import merge_increment, merge_new_loads
from tillhouse.lakehouse import Lakehouse
from tillhouse.schemas import FEED
from tillhouse.streaming.ingest import BronzeIngest


class SilverUpsert:
    """Merges each micro-batch into the silver layer.

    Rows are never dropped for arriving late. A cancellation that arrives before its sale is
    held in the cancellation ledger, which persists across restarts.
    """

    columns = tuple(FEED.names)

    def __init__(self, lakehouse: Lakehouse, stores: DataFrame):
        self._house = lakehouse
        self._stores = stores

    def __call__(self, batch: DataFrame, label: str) -> None:
        """Merge one micro-batch into silver."""
        merge_increment(self._house, batch, self._stores, stream_batch=label)


class DailyRevenueUpsert(SilverUpsert):
    """Merges each micro-batch into silver and recomputes affected dates in the published mart."""

    def __call__(self, batch: DataFrame, label: str) -> None:
        """Merge one micro-batch into silver and refresh the daily revenue mart."""
        super().__call__(batch, label)
        refresh_daily_revenue(self._house, self._stores)


class StreamingPipeline:
    """Loads POS line items into bronze and silver, runs quality checks, and refreshes the mart."""

    def __init__(self, lakehouse: Lakehouse):
        self._house = lakehouse
        self._ingest = BronzeIngest(lakehouse)

    def __call__(self, batch: DataFrame, label: str) -> None:
        """Run the full pipeline for one micro-batch."""
        self._ingest(batch, label)
        merge_new_loads(self._house)
        run_incremental_checks(self._house)
        refresh_daily_revenue(self._house, self._house.store_list())
