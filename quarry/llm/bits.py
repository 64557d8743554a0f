"""A table of bits that tells tasks which of very many hashes may matter, in the same memory at any number of them."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bits of a table (16 MB).
PLACES = 1 << 27


def bit_table(df: DataFrame, place: Column) -> np.ndarray:
    """Bits at all values of ``place`` modulo ``PLACES``, put together in Spark.

    Values that share a place with a listed one pass too, so what passes must
    still be joined or counted. That costs work, never results.
    """
    bits = df.select((F.pmod(place, F.lit(PLACES)) + 1).alias("place")).groupBy(F.bitmap_bucket_number("place").alias("part"))
    table = np.zeros(PLACES // 8, np.uint8)
    for row in bits.agg(F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("bits")).collect():  # at most PLACES bits
        own = np.frombuffer(row.bits, np.uint8)
        table[(row.part - 1) * len(own) : row.part * len(own)] = own
    return table


def may_be_listed(table: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Whether the bit at each value (modulo the bits of the table) is set."""
    places = values % (8 * len(table))
    return (table[places >> 3] >> (places & 7).astype(np.uint8) & 1).astype(bool)
