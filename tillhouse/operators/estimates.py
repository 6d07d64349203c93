"""Sketch-based reports, for when exact distinct counts and quantiles are too expensive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
)

from tillhouse.functions.metrics import is_live_sale
from tillhouse.functions.money import to_roubles
from tillhouse.operators.joins import join_stores

# 2**14 HyperLogLog registers give a standard error of 0.8% at 16 KB per sketch.
SKETCH_BITS = 14

# A quantile's rank error is at most 1 / QUANTILE_ACCURACY of the group's receipt count.
QUANTILE_ACCURACY = 2000
QUANTILES = {"p50_rub": 0.5, "p90_rub": 0.9, "p99_rub": 0.99}


def distinct_receipts_and_buyers(silver: DataFrame, stores: DataFrame) -> DataFrame:
    """Estimate distinct receipts and known customers by region, per day and in total (null date).

    The total merges the daily sketches, so sales are scanned once and a customer who appears on
    several days is counted once.
    """
    daily_sketches = (
        join_stores(silver.filter(is_live_sale()), stores, "region")
        .groupBy("region", "event_date")
        .agg(
            count("*").alias("line_count"),
            hll_sketch_agg("receipt_id", SKETCH_BITS).alias("receipts"),
            hll_sketch_agg("customer_id", SKETCH_BITS).alias("customers"),
        )
    )
    rollup_date = explode(array("event_date", lit(None)))
    return (
        daily_sketches.withColumn("event_date", rollup_date)
        .groupBy("region", "event_date")
        .agg(
            F.sum("line_count").alias("line_count"),
            hll_sketch_estimate(hll_union_agg("receipts")).alias("receipts"),
            hll_sketch_estimate(hll_union_agg("customers")).alias("customers"),
        )
    )


def check_quantiles(silver: DataFrame, stores: DataFrame) -> DataFrame:
    """Estimate the median and upper quantiles of receipt amounts by region and format."""
    receipts = (
        join_stores(silver.filter(is_live_sale()), stores, "region", "format")
        .groupBy("region", "format", "receipt_id")
        .agg(F.sum("price_paid_kop").alias("amount_kop"))
    )
    estimates = percentile_approx(
        "amount_kop", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return receipts.groupBy("region", "format").agg(
        count("*").alias("receipts"),
        *(
            to_roubles(estimates[index]).alias(name)
            for index, name in enumerate(QUANTILES)
        ),
    )
