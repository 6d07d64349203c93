"""Test raw-to-silver cleaning against a row-by-row Python reference implementation."""

from random import Random

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import AnalysisException, SparkRuntimeException

from tests import brute_force
from tests.building import (
    UNLISTED_STORE,
    make_cancel,
    make_df,
    collect_as_map,
    collect_records,
    make_refund,
    sale,
    values,
)
from tests.odd_data import EDGE_CASES, random_feed_with_collisions
from tillhouse.operators import profiles, quality
from tillhouse.operators.cleaning import (
    apply_corrections,
    clean_rows,
    get_corrected_ids,
    deduplicate_by_arrival,
    fold_cancels,
    filter_valid_rows,
)
from tillhouse.operators.joins import salt, salted_left_join
from tillhouse.schemas import FEED, STORES


@pytest.mark.usefixtures("either_join")
@given(seed=st.integers())
def test_silver_matches_brute_force_reference(spark, stores, seed):
    feed = random_feed_with_collisions(Random(seed)) + EDGE_CASES
    silver_df = fold_cancels(clean_rows(make_df(spark, feed), stores))
    assert collect_records(silver_df, "event_id") == brute_force.expected_silver_rows(
        feed
    )


def test_only_first_valid_record_per_event_can_cancel_a_sale(spark, stores):
    feed = [
        *map(sale, (1, 2, 3, 4)),
        make_cancel(101, of=1, price_paid_kop=-1),
        make_refund(202, of=2, file=10),
        make_cancel(202, of=2, file=11),
        make_cancel(303, of=3, file=9, store_id=UNLISTED_STORE),
        make_cancel(303, of=4, file=10),
    ]
    silver_df = fold_cancels(clean_rows(make_df(spark, feed), stores))
    expected_flags = {1: False, 2: False, 3: False, 4: True, 202: False}
    assert collect_as_map(silver_df, "event_id", "is_cancelled") == expected_flags


def test_corrected_ids_include_sale_referenced_by_later_duplicate_cancel(spark):
    feed = [
        *map(sale, (1, 2, 3)),
        make_cancel(9, of=1, file=11),
        make_cancel(9, of=2, file=12),
    ]
    corrections_df = make_df(spark, [sale(4, file=11)])
    assert values(get_corrected_ids(make_df(spark, feed), corrections_df)) == [
        1,
        2,
        4,
        9,
    ]


@pytest.mark.usefixtures("either_join")
def test_deduplicating_unvalidated_rows_requires_only_event_id(spark):
    feed = [
        sale(1, operation_type=None),
        sale(2, product_id=None),
        sale(3) | {"event_id": None},
    ]
    assert values(deduplicate_by_arrival(make_df(spark, feed))) == [1, 2]


def test_every_row_is_either_valid_or_rejected(spark, stores):
    required_columns = (
        "event_ts",
        "operation_type",
        "product_id",
        "price_paid_kop",
        "store_id",
    )
    invalid_rows = [
        sale(i) | {column: None} for i, column in enumerate(required_columns)
    ]
    raw_df = make_df(
        spark, [*invalid_rows, sale(10, price_paid_kop=0), sale(11, product_id=-7)]
    )
    assert values(filter_valid_rows(raw_df, stores)) == [10, 11]
    assert values(quality.get_rejected_rows(raw_df, stores)) == [0, 1, 2, 3, 4]


def test_null_store_id_in_dimension_does_not_hide_unknown_stores(spark):
    stores_df = make_df(spark, [{"store_id": 1}, {"store_name": "No id"}], STORES)
    raw_df = make_df(spark, [sale(1), sale(2, store_id=UNLISTED_STORE)])
    assert profiles.profile_defects(raw_df, stores_df).first().unknown_store == 1


def test_correction_replaces_entire_hour(spark):
    raw_df = make_df(spark, [sale(1, at=1), sale(2, at=1), sale(3, at=2)])
    corrections_df = make_df(spark, [sale(4, at=1), sale(5, at=3)])
    assert values(apply_corrections(raw_df, corrections_df)) == [3, 4, 5]


def test_price_assertion_raises_even_when_action_reads_no_columns(spark):
    raw_df = make_df(
        spark, [sale(1), sale(2, price_paid_kop=None), sale(3, price_paid_kop=-1)]
    )
    assert quality.with_price_assertion(raw_df.limit(2)).count() == 2
    with pytest.raises(SparkRuntimeException, match=quality.PRICE_RULE):
        quality.with_price_assertion(raw_df).count()
    with pytest.raises(
        quality.DataQualityError, match=f"operation 3 .* {quality.PRICE_RULE}"
    ):
        quality.check_prices(raw_df)


def test_missing_column_fails_at_analysis_time(spark, stores):
    with pytest.raises(AnalysisException, match="price_paid_kop"):
        filter_valid_rows(make_df(spark, [], FEED[:5]), stores)


def test_salted_join_distributes_hot_key_without_losing_rows(spark):
    skewed_df = spark.range(90_000).selectExpr("id", "if(id % 3 = 0, 0, id) AS key")
    lookup_df = spark.range(0, 90_000, 2).selectExpr("id AS key", "-id AS value")
    joined_df = salted_left_join(skewed_df, lookup_df, key="key", unique_id="id")
    assert (
        joined_df.count()
        == joined_df.filter("value <=> if(key % 2 = 0, -key, NULL)").count()
        == 90_000
    )
    assert max(values(skewed_df.groupBy("key", salt("id")).count(), "count")) < 1000
