"""Joins from fact rows to the store dimension, and to other facts on potentially skewed keys."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, pmod, shiftright, xxhash64

from tillhouse.functions.bitmaps import id_bit, id_block, id_bitmap_agg

# The maximum number of salt buckets per join key. Must be a power of two.
SALTS = 1024

# Blocks of 2**8 consecutive ids share a salt, so a typical receipt stays in one bucket.
_NEIGHBOUR_BITS = 8

# The Bloom filter size in bits: at most about a million bitmaps, regardless of the id count.
SIEVE_SLOTS = 2**26


def join_stores(rows: DataFrame, stores: DataFrame, *attributes: str) -> DataFrame:
    """Inner join rows to the store dimension, adding the given store attributes.

    The join hint is deliberately omitted: Spark broadcasts the dimension while its measured size is
    under the session's threshold, and otherwise uses a shuffle join with skew handling.
    """
    return rows.join(stores.select("store_id", *attributes), "store_id")


def build_id_bitmaps(rows: DataFrame) -> DataFrame:
    """Encode ``event_id`` values as bitmaps: at most one row per id, far fewer for dense ids."""
    blocks = rows.groupBy(id_block("event_id").alias("block"))
    return blocks.agg(id_bitmap_agg("event_id").alias("bitmap"))


def filter_by_id_bitmaps(rows: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Keep rows whose ``event_id`` is in the bitmaps created by ``build_id_bitmaps``."""
    return rows.join(bitmaps, _bitmap_join_condition("event_id"), "left_semi")


def split_by_candidate_ids(
    rows: DataFrame, ids: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split rows, without shuffling them, into possible ``event_id`` matches and non-matches.

    The ``ids`` are broadcast as a bounded, single-hash Bloom filter. The false positive rate is
    about 1.5% per million ids, so the possible matches still need an exact join.
    """
    slot = pmod(xxhash64("event_id"), lit(SIEVE_SLOTS)).alias("slot")
    blocks = ids.select(slot).groupBy(id_block("slot").alias("block"))
    bloom_filter = broadcast(blocks.agg(id_bitmap_agg("slot").alias("bitmap")))
    hashed_df = rows.select("*", slot)
    candidate_df, unmatched_df = (
        hashed_df.join(bloom_filter, _bitmap_join_condition("slot"), how)
        for how in ("left_semi", "left_anti")
    )
    return candidate_df.drop("slot"), unmatched_df.drop("slot")


def salt(unique_id: str) -> Column:
    """Return a deterministic salt below ``SALTS`` that evenly splits large sets of distinct ids."""
    return F.hash(shiftright(unique_id, _NEIGHBOUR_BITS)).bitwiseAND(SALTS - 1)


def salted_left_join(
    rows: DataFrame, lookup: DataFrame, key: str, unique_id: str
) -> DataFrame:
    """Left join ``rows`` to a large ``lookup`` that has one row per ``key``.

    Rows with a hot or null join key are spread over ``SALTS`` buckets. A lookup row is replicated
    only for the salts that occur with its key, so a typical key needs just one copy.
    """
    salted_df = rows.withColumn("salt", salt(unique_id))
    salted_lookup = salted_df.select(key, "salt").distinct().join(lookup, key)
    return salted_df.join(salted_lookup, [key, "salt"], "left").drop("salt")


def _bitmap_join_condition(name: str) -> Column:
    """Return a join condition matching a value's ``block`` and testing its bit in ``bitmap``."""
    return (id_block(name) == col("block")) & (
        col("bitmap").bitwiseAND(id_bit(name)) != 0
    )
