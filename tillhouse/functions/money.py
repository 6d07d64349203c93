"""Convert integer kopecks to roubles, using decimal arithmetic to keep totals exact."""

from pyspark.sql import Column
from pyspark.sql.functions import try_divide
from pyspark.sql.types import DecimalType

KOPECKS_PER_ROUBLE = 100
MONEY_DECIMAL = DecimalType(18, 2)
_INTEGER_DECIMAL = DecimalType(20, 0)


def to_roubles(kopecks: Column) -> Column:
    """Convert kopecks to exact decimal roubles for reporting."""
    return (kopecks.cast(_INTEGER_DECIMAL) / KOPECKS_PER_ROUBLE).cast(MONEY_DECIMAL)


def to_float_roubles(kopecks: Column) -> Column:
    """Convert kopecks to floating-point roubles for statistics and models."""
    return kopecks / KOPECKS_PER_ROUBLE


def mean_roubles(kopecks: Column, count: Column) -> Column:
    """Return the decimal mean in roubles from a total and count, rounded half up to the kopeck."""
    divisor = (count * KOPECKS_PER_ROUBLE).cast(_INTEGER_DECIMAL)
    return try_divide(kopecks.cast(_INTEGER_DECIMAL), divisor).cast(MONEY_DECIMAL)


def percent(part: Column, total: Column) -> Column:
    """Return ``part`` as a percentage of ``total``, or null if ``total`` is 0."""
    return try_divide(part.cast("double") * 100, total.cast("double"))
