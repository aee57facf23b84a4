"""Joins that stay balanced when one key holds a large share of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def skew_split_lookup(big: DataFrame, lookup: DataFrame, key: str, count_col: str, hot_share: float = 0.001) -> DataFrame:
    """Left join `big` to `lookup` (one row per `key`), with hot keys kept out of the shuffle.

    `lookup[count_col]` is how many rows of `big` carry the key. Keys holding
    more than `hot_share` of all counted rows are hot; there can be at most
    1 / `hot_share` of them, so their lookup rows are broadcast and joined to
    `big` where it lies, without moving its rows. The remaining rows are joined
    by the usual shuffle, which no longer contains the hot keys. Rows with a
    NULL key take the second path and find no match.
    """
    total = lookup.agg(F.sum(count_col).alias("t")).first()["t"] or 0
    hot = lookup.where(F.col(count_col) > F.lit(hot_share * total))
    hot_keys = F.broadcast(hot.select(key))
    on_hot = big.join(F.broadcast(hot), key, "inner")
    cold = big.join(hot_keys, key, "left_anti").join(lookup.join(hot_keys, key, "left_anti"), key, "left")
    return on_hot.unionByName(cold)
