"""Leave out rows whose key can't be among given keys, before a join or aggregate shuffles them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Bits of the map, which bounds it to 262,144 words however many keys there are.
MAP_BITS = 1 << 24


def possible_matches(rows: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """``rows`` without nearly all whose ``key`` isn't in ``keys``; every row whose key is there stays.

    Each key sets one bit of a map that is sent to all tasks. A few other keys share
    these bits, so an exact join or a condition has to follow.
    """
    return _by_map(rows, keys, key, "left_semi")


def certain_others(rows: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """The rows that ``possible_matches`` leaves out: none of them has its ``key`` in ``keys``."""
    return _by_map(rows, keys, key, "left_anti")


def _by_map(rows: DataFrame, keys: DataFrame, key: str, how: str) -> DataFrame:
    place = F.pmod(F.xxhash64(key), F.lit(MAP_BITS))
    word, bit = F.shiftright(place, 6), (place % 64).cast("int")
    flag: Column = F.call_function("shiftleft", F.lit(1).cast("bigint"), bit)
    bits = keys.groupBy(word.alias("_word")).agg(F.bit_or(flag).alias("_bits"))
    marked = rows.withColumn("_at", word).withColumn("_bit", bit)
    found = marked.join(F.broadcast(bits), (F.col("_at") == F.col("_word")) & (F.getbit("_bits", "_bit") == 1), how)
    return found.drop("_at", "_bit")
