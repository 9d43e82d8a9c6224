"""Ranks over a whole table without sorting it in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RANGES = 1000


def count_below(df: DataFrame, column: str, name: str, ranges: int = RANGES) -> DataFrame:
    """Each distinct non-NULL value of ``column`` with the number of rows that have a smaller one, as ``name``.

    Values are counted first, so a frequent one is a single row. Quantiles then cut the values into ranges of about
    equal size; each range is summed up by itself and starts with the total of the ranges before it, which are at
    most ``ranges`` numbers.
    """
    counts = df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("__n"))
    steps = [i / ranges for i in range(1, ranges)]
    bounds = counts.agg(F.percentile_approx(column, steps)).scalar()
    halves = F.array(*[F.lit(1 << i) for i in reversed(range(ranges.bit_length()))])  # binary search: how many bounds are not above
    part = F.aggregate(halves, F.lit(0), lambda n, half: n + F.when(
        F.get("__bounds", n + half - 1) <= F.col(column), half).otherwise(0))
    ranged = counts.withColumn("__bounds", bounds).select(column, "__n", part.alias("__part"))
    totals = ranged.groupBy("__part").agg(F.sum("__n").alias("__total"))
    earlier = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select(F.col("__part").alias("__p"), F.coalesce(F.sum("__total").over(earlier), F.lit(0)).alias("__before"))
    within = Window.partitionBy("__part").orderBy(column).rowsBetween(Window.unboundedPreceding, -1)
    smaller = F.coalesce(F.sum("__n").over(within), F.lit(0))
    return ranged.join(totals, F.col("__part") == F.col("__p")).select(column, (F.col("__before") + smaller).alias(name))
