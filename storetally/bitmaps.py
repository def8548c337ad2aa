"""Exact integer sets stored as bitmaps, so unions and intersections are ordinary Spark aggregations and joins.

Each row has a ``word`` index, which covers 64 consecutive integers, and a ``bits`` mask marking those in the set.
Empty words are omitted, so sparse sets stay small, and large sets can be partitioned across the cluster by word.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    call_function,
    coalesce,
    col,
    explode,
    getbit,
    lit,
    sequence,
)

WORD_BITS = 64


def word_index(value_col: str) -> Column:
    """Return the index of the bitmap word containing the value."""
    return call_function("div", value_col, lit(WORD_BITS)).alias("word")


def bit_mask(value_col: str) -> Column:
    """Return the single-bit mask for the value within its word."""
    bit_offset = (col(value_col) % WORD_BITS).cast("int")
    return call_function("shiftleft", lit(1).cast("bigint"), bit_offset).alias("bits")


def bitmap_union() -> Column:
    """Aggregate the masks of one word into their union with a bitwise OR."""
    return bit_or("bits").alias("bits")


def bitmap_cardinality() -> Column:
    """Count the set bits across rows. Each row must hold a distinct word."""
    return coalesce(F.sum(bit_count("bits")), lit(0))


def members(bitmap: DataFrame, output_col: str) -> DataFrame:
    """Explode a bitmap into one row per member, replacing ``word`` and ``bits`` with ``output_col``."""
    bit_offsets = bitmap.withColumn(
        "_bit", explode(sequence(lit(0), lit(WORD_BITS - 1)))
    )
    set_bits = bit_offsets.filter(getbit("bits", "_bit") == 1)
    return set_bits.withColumn(output_col, col("word") * WORD_BITS + col("_bit")).drop(
        "word", "bits", "_bit"
    )
