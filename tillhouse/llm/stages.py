"""Helpers for materializing intermediate results between the stages of a long job."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tillhouse.session import checkpoint, get_shared_folder
from tillhouse.sources.storage import ManagedFolder

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def checkpoint_and_free_shuffles(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to the shared folder, and have Spark delete the upstream shuffle files.

    A job then needs disk space only for its largest stage rather than for all of them, and losing
    an executor recomputes only the stage in progress.
    """
    with _shuffle_cleanup_enabled(rows.sparkSession):
        # The setting is read when a DataFrame is created, so create a new one with select("*").
        return checkpoint(rows.select("*"))


@contextmanager
def settled_briefly(rows: DataFrame) -> Iterator[DataFrame]:
    """Like ``checkpoint_and_free_shuffles``, but use a temporary Parquet table deleted on exit."""
    spark = rows.sparkSession
    folder = ManagedFolder(spark, f"{get_shared_folder(spark)}/tillhouse")
    try:
        with _shuffle_cleanup_enabled(spark):
            rows.select("*").write.parquet(folder.root)
        yield spark.read.schema(rows.schema).parquet(folder.root)
    finally:
        folder.discard()


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_value)
