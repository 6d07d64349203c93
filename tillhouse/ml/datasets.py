"""Training sets built from the silver layer, and summaries for exploratory analysis.

Only live sales are included. The buyer id is left out of every set because it would leak the
loyalty label.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    hour,
    lit,
    pmod,
    when,
    xxhash64,
)

from tillhouse.functions.metrics import is_live_sale
from tillhouse.functions.money import KOPECKS_PER_ROUBLE, to_float_roubles, percent
from tillhouse.operators.joins import join_stores
from tillhouse.schemas import CASH, StoreFormats

SEED = 42
TRAIN, TEST = "train", "test"

_SPLIT_BUCKETS = 1_000_000


def build_store_hours(
    silver: DataFrame, stores: DataFrame, test_from: date
) -> DataFrame:
    """Aggregate hourly revenue per store, with a time-based ``split`` to prevent data leakage."""
    hourly_revenue = (
        silver.filter(is_live_sale())
        .groupBy("store_id", "event_date", hour("event_ts").alias("hour_msk"))
        .agg(to_float_roubles(F.sum("price_paid_kop")).alias("revenue_rub"))
    )
    split = when(col("event_date") < test_from, TRAIN).otherwise(TEST).alias("split")
    return join_stores(hourly_revenue, stores, "format", "region").select(
        "store_id", "format", "region", "event_date", "hour_msk", "revenue_rub", split
    )


def mean_revenue_by_format(
    store_hours_df: DataFrame, formats: StoreFormats = StoreFormats()
) -> DataFrame:
    """Return mean store revenue by hour of day, in thousands, with one column per format."""
    by_format = store_hours_df.groupBy("hour_msk").pivot("format", list(formats))
    return by_format.agg(avg("revenue_rub") / 1000).toDF("hour_msk", *formats._fields)


def receipts(silver: DataFrame, stores: DataFrame) -> DataFrame:
    """Return one row per date, receipt and store format. ``label`` is 1 for loyalty members."""
    total_paid = F.sum("price_paid_kop")
    total_regular = F.sum("price_regular_kop")
    return (
        join_stores(silver.filter(is_live_sale()), stores, "format")
        .groupBy("receipt_id", "event_date", "format")
        .agg(
            F.max("is_loyalty").cast("int").alias("label"),
            count("*").alias("items"),
            to_float_roubles(total_paid).alias("amount_rub"),
            percent(total_regular - total_paid, total_regular).alias("discount_pct"),
            F.min("payment_method").alias("payment_method"),
            hour(F.min("event_ts")).alias("hour_msk"),
        )
    )


def with_random_split(
    receipts_df: DataFrame, test_fraction: float = 0.2, seed: int = SEED
) -> DataFrame:
    """Add a train/test ``split`` column based on a seeded hash of the receipt id.

    Unlike ``randomSplit``, this depends on neither row order nor partitioning, so a recomputed task
    or a later run assigns each receipt to the same split.
    """
    bucket = pmod(xxhash64(lit(seed), "receipt_id"), lit(_SPLIT_BUCKETS))
    split = when(bucket < test_fraction * _SPLIT_BUCKETS, TEST).otherwise(TRAIN)
    return receipts_df.withColumn("split", split)


def train_rows(dataset: DataFrame) -> DataFrame:
    """Return the rows in the training split."""
    return dataset.filter(col("split") == TRAIN)


def filter_test_rows(dataset: DataFrame) -> DataFrame:
    """Return the rows in the held-out test split."""
    return dataset.filter(col("split") == TEST)


def class_means(receipts_df: DataFrame) -> DataFrame:
    """Return receipt counts and feature means for loyalty members and non-members."""
    means = [avg(name).alias(name) for name in ("items", "amount_rub", "discount_pct")]
    return receipts_df.groupBy("label").agg(count("*").alias("receipts"), *means)


def pivot_labels_by_payment(receipts_df: DataFrame) -> DataFrame:
    """Count receipts by payment method, with one column per label. Empty cells are null."""
    counts = receipts_df.groupBy("payment_method").pivot("label", [0, 1]).count()
    return counts.toDF("payment_method", "label_0", "label_1")


def store_features(silver: DataFrame, stores: DataFrame) -> DataFrame:
    """Compute daily traffic, average check, basket size and cash share per store with sales."""
    # A receipt's payment method is the minimum across its items. Comparing to CASH before taking
    # the minimum lets Spark aggregate without a sort.
    method = col("payment_method")
    cash_comparison = (
        when(method < CASH, -1).when(method == CASH, 0).when(method > CASH, 1)
    )
    per_receipt = (
        silver.filter(is_live_sale())
        .groupBy("receipt_id", "store_id", "event_date")
        .agg(
            count("*").alias("items"),
            F.sum("price_paid_kop").alias("paid_kop"),
            (F.min(cash_comparison) == 0).alias("in_cash"),
        )
    )
    receipt_count = count("*")
    features = per_receipt.groupBy("store_id").agg(
        (receipt_count / count_distinct("event_date")).alias("receipts_per_day"),
        (F.sum("paid_kop") / (receipt_count * KOPECKS_PER_ROUBLE)).alias(
            "avg_check_rub"
        ),
        (F.sum("items") / receipt_count).alias("items_per_receipt"),
        percent(count_if("in_cash"), receipt_count).alias("cash_share_pct"),
    )
    attributes = ("store_name", "city", "region", "format")
    return join_stores(features, stores, *attributes).select(
        "store_id", *attributes, *features.columns[1:]
    )
