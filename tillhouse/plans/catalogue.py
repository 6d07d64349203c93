"""Registry of all plans, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tillhouse.plans import (
    exploration,
    forecasts,
    loads,
    loyalty,
    marts,
    merges,
    quality,
    segments,
    streams,
)

Plan = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    loads,
    merges,
    marts,
    quality,
    exploration,
    forecasts,
    loyalty,
    segments,
    streams,
)

PLANS: dict[str, Plan] = {
    name: member
    for module in _MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and name[0] != "_"
}


def get_equivalent_sql(plan_name: str) -> str | None:
    """Return the plan's equivalent DuckDB query, or ``None`` if it has no SQL equivalent."""
    return getattr(
        inspect.getmodule(PLANS[plan_name]), f"{plan_name.upper()}_SQL", None
    )
