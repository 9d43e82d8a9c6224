"""Keep one row per key: the first by a given ordering."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str | Column], order: Sequence[Column]) -> DataFrame:
    """Rows ranked first within each key by ``order``; NULL keys form one group.

    Written as ``row_number() == 1`` so that Spark inserts a partial
    window-group limit before the shuffle: each map task forwards at most one
    row per key, which also shrinks a hot key (such as a large NULL-id group)
    to one row per input partition before it is exchanged.
    """
    rank = "__rank"
    window = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank, F.row_number().over(window)).where(F.col(rank) == 1).drop(rank)
