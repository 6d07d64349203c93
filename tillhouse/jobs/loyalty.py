"""Separate jobs for training the loyalty model and scoring receipts with it."""

from datetime import date

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillhouse.ml import datasets, loyalty
from tillhouse.session import checkpoint
from tillhouse.sources.editions import Publisher, get_current_edition


def train_and_save(
    receipts_df: DataFrame, event_date: date, model_path: str
) -> PipelineModel | None:
    """Fit the logistic model on one date's training split and publish it to ``model_path``.

    Categorical encoding, scaling and the classifier are saved as one pipeline. If the receipts do
    not contain both classes, nothing is saved and ``None`` is returned.
    """
    split_df = datasets.with_random_split(
        receipts_df.filter(col("event_date") == event_date)
    )
    model = loyalty.fit_logistic(checkpoint(split_df))
    if model is not None:
        Publisher(receipts_df.sparkSession).publish(model_path, model.save)
    return model


def score(receipts_df: DataFrame, model_path: str) -> DataFrame:
    """Add ``probability`` and ``prediction`` using the saved model. Labels are not required."""
    model = PipelineModel.load(
        get_current_edition(receipts_df.sparkSession, model_path)
    )
    return loyalty.with_scores(receipts_df, model)
