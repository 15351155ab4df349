"""A cheap test before a join or aggregate: which rows may have one of some keys.

Each key sets one bit of a table of bits, which is small enough for every task to hold.  Rows
without their bit have none of the keys and need no shuffle.  A few others have the bit of a
foreign key, so those that remain still take part in the exact join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Number of bits.  With more keys than that nearly all rows remain, but none is ever lost.
BITS = 1 << 24


def with_candidates(rows: DataFrame, keys: DataFrame, *columns: str) -> DataFrame:
    """``rows`` with ``is_candidate``: true for all whose ``columns`` equal those of a row of
    ``keys``, and for few others."""
    place = F.pmod(F.xxhash64(*columns), F.lit(BITS))
    word = F.shiftright(place, 6).alias("_word")
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(place, F.lit(64)).cast("int")).alias("_bit")
    words = keys.select(word, bit).groupBy("_word").agg(F.bit_or("_bit").alias("_bits"))
    # At most BITS / 64 rows of two numbers.
    placed = rows.select("*", word, bit).join(F.broadcast(words), "_word", "left")
    is_set: Column = F.coalesce(F.col("_bits").bitwiseAND(F.col("_bit")) != 0, F.lit(False))
    return placed.select(*[placed[c] for c in rows.columns], is_set.alias("is_candidate"))


def candidates(rows: DataFrame, keys: DataFrame, *columns: str) -> DataFrame:
    """The ``rows`` that may have a key, see :func:`with_candidates`."""
    return with_candidates(rows, keys, *columns).where("is_candidate").drop("is_candidate")
