"""Atomic publishing of outputs that a rerun fully replaces, such as a saved model or CSV export.

Overwriting in place would make the output unavailable during the write and lose it on failure.
Instead, each run writes a new numbered edition, and readers use the latest complete one.
"""

from collections.abc import Callable

from pyspark.sql import SparkSession

from tillhouse.sources.storage import Folder, ManagedFolder

_EDITION_PREFIX = "edition-"
_COMPLETION_MARKER = "_COMPLETE"


def get_current_edition(spark: SparkSession, location: str) -> str:
    """Return the path of the latest complete edition at ``location``."""
    folder = Folder(spark, location)
    for name in reversed(_list_editions(folder)):
        if folder.exists(f"{name}/{_COMPLETION_MARKER}"):
            return folder.path(name)
    raise FileNotFoundError(f"nothing is published at {location}")


class Publisher:
    """Publishes editions. A superseded edition is deleted only if this instance wrote it."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._published: dict[str, ManagedFolder] = {}

    def publish(self, location: str, write_fn: Callable[[str], None]) -> str:
        """Write a new edition with ``write_fn``, mark it as current and return its path."""
        edition_names = _list_editions(Folder(self._spark, location))
        next_number = int(edition_names[-1].split("-")[1]) + 1 if edition_names else 1
        edition = ManagedFolder(
            self._spark, location, f"{_EDITION_PREFIX}{next_number:06d}-"
        )
        write_fn(edition.root)
        edition.create_text(_COMPLETION_MARKER, "")
        if location in self._published:
            self._published[location].discard()
        self._published[location] = edition
        return edition.root


def _list_editions(folder: Folder) -> list[str]:
    return [name for name in folder.names() if name.startswith(_EDITION_PREFIX)]
