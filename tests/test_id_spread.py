"""Test the ranges and buckets that summarize a batch's ID distribution."""

from tests.building import values
from tillhouse.operators.id_spread import MAX_RANGES, IdDistribution
from tillhouse.sources.literals import create_literal_df


def ids(spark, *event_ids):
    return create_literal_df(spark, zip(event_ids), "event_id long")


def test_outlier_id_gets_its_own_range(spark):
    distribution = IdDistribution.of(
        ids(spark, -(2**63), 10**9, 10**9 + 50, None, 2**62)
    )
    assert distribution.ranges == [
        (-(2**63), -(2**63)),
        (10**9, 10**9 + 50),
        (2**62, 2**62),
    ]
    assert (len(distribution.buckets), distribution.count) == (3, 4)


def test_sparse_ids_are_covered_within_max_ranges(spark):
    sparse_ids_df = ids(spark, *(n**5 for n in range(5000)))
    distribution = IdDistribution.of(sparse_ids_df)
    assert len(distribution.ranges) <= MAX_RANGES
    assert values(sparse_ids_df.filter(distribution.covers())) == values(sparse_ids_df)


def test_empty_distribution_matches_no_rows(spark):
    assert ids(spark, 1).filter(IdDistribution.of(ids(spark)).covers()).isEmpty()
