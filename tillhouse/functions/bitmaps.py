"""Bitmap encoding of integer IDs in blocks of 64 consecutive values.

POS terminals assign sequential event IDs, so map-side aggregation by block shuffles up to 64 times
fewer rows. Sparse IDs still take one row each, as they would without bitmaps; the results are the
same either way.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    call_function,
    col,
    lit,
    shiftright,
    zeroifnull,
)

_BLOCK_BITS = 6


def id_block(id_col: str) -> Column:
    """Return the index of the block that contains the ID."""
    return shiftright(id_col, _BLOCK_BITS)


def id_bit(id_col: str) -> Column:
    """Return a single-bit mask for the ID's position within its block."""
    bit_position = col(id_col).bitwiseAND(2**_BLOCK_BITS - 1).cast("int")
    return call_function("shiftleft", lit(1).cast("bigint"), bit_position)


def id_bitmap_agg(id_col: str) -> Column:
    """Aggregate the IDs in one block into a bitmap."""
    return zeroifnull(bit_or(id_bit(id_col)))


def count_distinct_ids(id_col: str) -> Column:
    """Count the distinct IDs in one block. Sum across blocks for an exact distinct count."""
    return bit_count(id_bitmap_agg(id_col))
