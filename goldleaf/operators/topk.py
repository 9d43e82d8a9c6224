"""Top-N per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n_per_group(df: DataFrame, groups: Sequence[str | Column], order: Sequence[Column], n: int,
                    rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows of each group by ``order``, numbered from 1 without gaps.

    ``row_number() <= n`` lets Spark apply a partial window-group limit before
    the shuffle, so at most ``n`` rows per group leave each map task even when
    one group is very large.
    """
    window = Window.partitionBy(*groups).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(window)).where(F.col(rank_col) <= n)
