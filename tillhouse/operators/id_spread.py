"""The id distribution of a batch, used for data skipping when looking up stored ids.

Tills assign increasing operation ids, so a batch's ids are clustered. Scattered ids give the
same results, at the cost of scanning more data.
"""

from dataclasses import dataclass
from functools import reduce
from itertools import accumulate
from operator import or_
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, shiftright

# Each block of about four million consecutive ids maps to one bucket.
ID_BLOCK_BITS = 22
NUM_BUCKETS = 4096

# The maximum number of ranges in a filter. Above this, the closest ranges are merged.
MAX_RANGES = 32


def id_bucket(id_col: str = "event_id") -> Column:
    """Return an id's hash bucket. It depends only on the id, so outliers cannot affect others."""
    return pmod(F.hash(shiftright(id_col, ID_BLOCK_BITS)), lit(NUM_BUCKETS))


@dataclass(frozen=True)
class IdDistribution:
    """The buckets, covering ranges and count of a batch of ids."""

    buckets: list[int]
    ranges: list[tuple[int, int]]
    count: int

    @classmethod
    def of(cls, df: DataFrame) -> Self:
        """Summarize ``event_id`` in a single aggregation, collecting at most one row per bucket."""
        aggs = F.min("event_id"), F.max("event_id"), F.count("*")
        bucket_stats = (
            df.dropna(subset="event_id").groupBy(id_bucket()).agg(*aggs).collect()
        )
        ranges = _coalesce_ranges([(low, high) for _, low, high, _ in bucket_stats])
        return cls(
            [row[0] for row in bucket_stats],
            ranges,
            sum(row[3] for row in bucket_stats),
        )

    def covers(self, id_col: str = "event_id") -> Column:
        """Return a range predicate covering all the ids, so Parquet scans can skip row groups."""
        return reduce(
            or_, (col(id_col).between(*bounds) for bounds in self.ranges), lit(False)
        )


def _coalesce_ranges(ranges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    if not ranges:
        return []
    starts, ends = zip(*sorted(ranges))
    gaps = [
        gap for gap in zip(accumulate(ends, max), starts[1:]) if gap[1] > gap[0] + 1
    ]
    widest_gaps = sorted(
        sorted(gaps, key=lambda gap: gap[0] - gap[1])[: MAX_RANGES - 1]
    )
    bounds = [starts[0], *(bound for gap in widest_gaps for bound in gap), max(ends)]
    return list(zip(bounds[::2], bounds[1::2]))
