"""Type-2 version history: validity ends, point-in-time lookup."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_neighbours(df: DataFrame, key: Column, start: str, ties: Sequence[str], value: str,
                    next_start: str, previous_value: str) -> DataFrame:
    """Add the next version's ``start`` and the previous version's ``value`` within each key.

    Versions are ordered by ``start`` and then ``ties``, NULLs first; NULL keys
    form one group. Equal to ``lead`` and ``lag`` over the whole key, but each
    calendar month of a key is sorted by itself, so a key with very many
    versions is spread over tasks. A month's first and last version continue
    into the neighbouring months of the same key, of which one row each is kept.
    """
    rows = df.withColumn("__key", key).withColumn("__month", F.date_trunc("month", start))
    order = [F.col(c).asc_nulls_first() for c in (start, *ties)]
    last = F.max(F.struct(start, *ties, F.col(value).alias("__value")))
    months = rows.groupBy("__key", "__month").agg(F.min(start).alias("__first"), last.alias("__last"))
    by_month = Window.partitionBy("__key").orderBy(F.col("__month").asc_nulls_first())
    months = months.select(
        F.col("__key").alias("__k"), F.col("__month").alias("__m"),
        F.lead("__first").over(by_month).alias("__after"), F.lag("__last.__value").over(by_month).alias("__before"))
    same = F.col("__key").eqNullSafe(F.col("__k")) & F.col("__month").eqNullSafe(F.col("__m"))
    within = Window.partitionBy("__key", "__month").orderBy(*order)
    is_last, is_first = (f(F.lit(True)).over(within).isNull() for f in (F.lead, F.lag))
    return rows.join(months, same).select(
        *[F.col(c) for c in df.columns],
        F.when(is_last, F.col("__after")).otherwise(F.lead(start).over(within)).alias(next_start),
        F.when(is_first, F.col("__before")).otherwise(F.lag(value).over(within)).alias(previous_value))


def valid_version_join(facts: DataFrame, versions: DataFrame, fact_key: Column, version_key: Column,
                       fact_date: Column, start: Column, end: Column) -> DataFrame:
    """Left-join each row of ``facts`` to every row of ``versions`` valid on its date.

    The roles may be swapped (versions on the left, dated facts on the
    right) to keep every version instead of every fact.

    Valid means ``start <= date`` and (``end`` is NULL or ``date < end``).
    The equality part is a hash-partitioned equi-join on the key; the range
    test is evaluated inside the join. Left rows without a match are kept
    once with NULL right columns.
    """
    condition = (fact_key == version_key) & (start <= fact_date) & (end.isNull() | (fact_date < end))
    return facts.join(versions, condition, "left")
