"""Grouped checks and profiles: repeated keys, distinct values, report order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from goldleaf.functions.text import fold


def duplicate_keys(df: DataFrame, key: Column, name: str, include_null: bool = False,
                   report: Column | None = None) -> DataFrame:
    """Keys that occur more than once, with their row count ``n``.

    ``include_null`` also reports the NULL key whenever it occurs. When
    ``report`` is given, rows are grouped by ``key`` and the group is shown by
    the smallest value of ``report`` (e.g. group by a folded key, show the
    original spelling). Counting is a hash aggregate with map-side partial
    counts, so a hot key costs one row per map task in the shuffle.
    """
    k = "__key"
    grouped = df.groupBy(key.alias(k))
    if report is None:
        counted = grouped.agg(F.count(F.lit(1)).alias("n")).withColumnRenamed(k, name)
    else:
        counted = grouped.agg(F.min(report).alias(name), F.count(F.lit(1)).alias("n")).drop(k)
    keep = F.col("n") > 1
    if include_null:
        keep = keep | F.col(name).isNull()
    return counted.where(keep).select(name, "n")


def distinct_folded(df: DataFrame, column: str) -> DataFrame:
    """One row per value compared ignoring case and trailing spaces.

    Each group shows its smallest original spelling; NULL is one group.
    """
    return df.groupBy(fold(column).alias("__k")).agg(F.min(column).alias(column)).select(column)


def sort_report(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Ascending sort, NULLs first, for reports read by a person."""
    return df.orderBy(*[F.col(c).asc_nulls_first() for c in columns])
