"""Left equi-joins on folded keys, and match tests.

Keys compare ignoring letter case and trailing spaces (see ``fold``). The joins
carry no hints: both sides may grow with the data, and adaptive execution
broadcasts a side that proves small at run time, or splits a skewed partition
when one key is hot.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from goldleaf.functions.text import fold


def enrich(left: DataFrame, right: DataFrame, left_key: Column, right_key: Column,
           fold_keys: bool = True) -> DataFrame:
    """Left outer join; unmatched left rows survive, NULL keys never match,
    repeated right keys multiply left rows."""
    cond = fold(left_key) == fold(right_key) if fold_keys else left_key == right_key
    return left.join(right, cond, "left")


def has_match(left: DataFrame, right: DataFrame, left_key: Column, right_key: Column,
              flag: str, fold_keys: bool = True) -> DataFrame:
    """Add boolean ``flag``: whether some right row matches the left key.

    The right side is reduced to its distinct keys first, so a left row is
    never multiplied, and the test costs one aggregate plus one join.
    """
    key = "__match_key"
    rk = fold(right_key) if fold_keys else right_key
    lk = fold(left_key) if fold_keys else left_key
    keys = right.select(rk.alias(key)).where(F.col(key).isNotNull()).distinct().withColumn(flag, F.lit(True))
    joined = left.join(keys, lk == F.col(key), "left").drop(key)
    return joined.withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))


def without_match(left: DataFrame, right: DataFrame, left_key: Column, right_key: Column,
                  fold_keys: bool = True) -> DataFrame:
    """Left rows whose key matches no right row (NULL keys included)."""
    cond = fold(left_key) == fold(right_key) if fold_keys else left_key == right_key
    return left.join(right, cond, "left_anti")
