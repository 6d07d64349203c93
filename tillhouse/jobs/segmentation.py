"""Weekly retraining of the store segmentation model."""

import logging
from dataclasses import astuple, dataclass
from datetime import UTC, date, datetime

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import avg, col, desc, lead, lit

from tillhouse.lakehouse import Lakehouse
from tillhouse.ml import segments
from tillhouse.operators.ranking import with_row_number
from tillhouse.schemas import StoreFormats
from tillhouse.session import checkpoint, run_concurrently
from tillhouse.sources.editions import Publisher, get_current_edition
from tillhouse.sources.literals import create_literal_df

log = logging.getLogger(__name__)

SEGMENTS_TABLE = "ml_store_segments"
PROFILE_TABLE = "ml_segment_profile"
RUN_LOG_TABLE = "ml_runs"

RUN_LOG_SCHEMA = """
    model_date date, k int, stores bigint, silhouette double, model_path string,
    trained_at timestamp
"""


@dataclass(frozen=True)
class RunLogEntry:
    """Metadata for one training run. A run with no stores has no model or model path."""

    model_date: date
    k: int
    stores: int
    silhouette: float | None
    model_path: str | None
    trained_at: datetime


class SegmentationJob:
    """Trains and saves segmentation models, publishes their segments, and logs each run."""

    def __init__(self, house: Lakehouse, formats: StoreFormats = StoreFormats()):
        self._formats = formats
        self._spark = house.spark
        self._models = house.path("models/store_segments")
        self._reporting = house.reporting
        self._publisher = Publisher(house.spark)

    def run(
        self,
        stores: segments.ScaledStores,
        model_date: date,
        k: int = segments.DEFAULT_SEGMENTS,
    ) -> segments.Segmentation:
        """Segment the stores, save the model under its date, and publish segments and profiles.

        A rerun overwrites only that date's model. The run log entry is written last, so every
        logged run is complete.
        """
        result = segments.segment(stores, k)
        model_path, silhouette, _ = run_concurrently(
            self._spark,
            lambda: self._save(result.model, model_date),
            result.silhouette,
            lambda: self._publish(result.stores, model_date),
        )
        silhouette = None if silhouette is None else round(silhouette, 4)
        entry = RunLogEntry(
            model_date, k, stores.count, silhouette, model_path, datetime.now(UTC)
        )
        entry_df = create_literal_df(self._spark, [astuple(entry)], RUN_LOG_SCHEMA)
        self._reporting.append(RUN_LOG_TABLE, entry_df)
        log.info("%s", entry)
        return result

    def journal(self) -> DataFrame:
        """Return all runs in training order, with the mean silhouette score per model date."""
        runs_df = with_row_number(
            self._reporting.read(RUN_LOG_TABLE), "run_no", "trained_at"
        )
        return runs_df.withColumns(
            {
                "date_silhouette": avg("silhouette").over(
                    Window.partitionBy("model_date")
                ),
                "is_latest": lead("run_no").over(Window.orderBy("run_no")).isNull(),
            }
        )

    def place(self, candidates_df: DataFrame) -> DataFrame:
        """Add ``model_date``, ``cluster`` and ``segment`` using the most recently trained model."""
        latest_run = (
            self._reporting.read(RUN_LOG_TABLE).orderBy(desc("trained_at")).first()
        )
        features_df = candidates_df.withColumn("model_date", lit(latest_run.model_date))
        return segments.place(features_df, self._load(latest_run.model_path))

    def roll_back(self, features_df: DataFrame, model_date: date) -> None:
        """Score ``features_df`` with an earlier date's saved model and publish the segments.

        Does not retrain or renumber segments. All models and run log entries are retained.
        """
        runs_df = self._reporting.read(RUN_LOG_TABLE).filter(
            col("model_date") == model_date
        )
        if (run := runs_df.orderBy(desc("trained_at")).first()) is None:
            raise LookupError(f"the journal has no segmentation of {model_date}")
        segmented_df = segments.place(features_df, self._load(run.model_path))
        self._publish(checkpoint(segmented_df.dropna(subset="segment")), model_date)

    def _publish(self, stores: DataFrame, model_date: date) -> None:
        output_df = segments.format_for_publication(stores).withColumn(
            "model_date", lit(model_date)
        )
        run_concurrently(
            self._spark,
            lambda: self._reporting.replace(SEGMENTS_TABLE, output_df),
            lambda: self._reporting.replace(
                PROFILE_TABLE, segments.profile_segments(stores, self._formats)
            ),
        )

    def _load(self, model_path: str | None) -> PipelineModel | None:
        return (
            PipelineModel.load(get_current_edition(self._spark, model_path))
            if model_path
            else None
        )

    def _save(self, model: PipelineModel | None, model_date: date) -> str | None:
        if model is None:
            return None
        model_path = f"{self._models}/{model_date}"
        self._publisher.publish(model_path, model.save)
        return model_path
