"""Refreshes of all cleaned tables as one numbered version, and what each version changed.

A version counts once its six tables are written and listed in
``{silver}.versions``; that list is switched in a single step. Until then, and if
anything fails before, the last version stays current. Earlier versions stay
readable by number.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from goldleaf.plans.silver import SILVER_BUILDS
from goldleaf.schemas import SILVER_DDL, SOURCE_TABLES, silver_schema
from goldleaf.settings import Layers, RunClock
from goldleaf.sources.catalog import ensure_table, full_refresh, switch_table, table_scan, write_version
from goldleaf.sources.raw import TableSet

VERSIONS_DDL = "version INT, table_name STRING, folder STRING, row_count BIGINT"
STAMP = "dwh_create_date"


def refresh_version(spark: SparkSession, raw: TableSet, clock: RunClock | None = None, layers: Layers | None = None) -> int:
    """Clean all six tables of ``raw`` as the next version and make it the current one; return its number."""
    layers, clock = layers or Layers.from_session(spark), clock or RunClock.from_session(spark)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {layers.silver}")
    listed = f"{layers.silver}.versions"
    ensure_table(spark, listed, VERSIONS_DDL)
    known = table_scan(spark, listed)
    version = (known.agg(F.max("version")).first()[0] or 0) + 1
    written = []
    for name in SOURCE_TABLES:
        cleaned = SILVER_BUILDS[name](raw.table(name), clock)
        written.append((version, name, *write_version(cleaned, f"{layers.silver}.{name}", SILVER_DDL[name], check_width=True)))
    full_refresh(known.unionAll(spark.createDataFrame(written, VERSIONS_DDL)), listed, VERSIONS_DDL)
    for _, name, folder, _ in written:
        switch_table(spark, f"{layers.silver}.{name}", SILVER_DDL[name], folder)
    return version


def version_table(spark: SparkSession, name: str, version: int, layers: Layers | None = None) -> DataFrame:
    """A cleaned table as it was in a version; before version 1 it is empty."""
    layers = layers or Layers.from_session(spark)
    found = table_scan(spark, f"{layers.silver}.versions").where((F.col("version") == version) & (F.col("table_name") == name)).first()
    if found is None:
        return spark.createDataFrame([], silver_schema(name))
    return spark.read.schema(silver_schema(name)).parquet(found["folder"])


def version_changes(spark: SparkSession, version: int, layers: Layers | None = None) -> DataFrame:
    """Rows of each table in a version, and how many the version before lacks or has in addition.

    Rows are compared in all columns but the load stamp, and copies are counted. Both versions are counted in one
    grouping, so no row is joined with its copies. Only a 128-bit hash of each row is moved for that, and nothing at
    all where the version before has no rows.
    """
    layers = layers or Layers.from_session(spark)
    listed = table_scan(spark, f"{layers.silver}.versions").where((F.col("version") == version - 1) & (F.col("row_count") > 0))
    filled = {r["table_name"] for r in listed.collect()}
    changes = []
    for name in SOURCE_TABLES:
        rows = _hashed_rows(version_table(spark, name, version, layers).drop(STAMP), 1)
        if name in filled:
            rows = rows.unionAll(_hashed_rows(version_table(spark, name, version - 1, layers).drop(STAMP), -1))
            # Nearly all rows differ from each other, so they are dealt out before they are counted.
            rows = rows.repartition("hash_1", "hash_2").groupBy("hash_1", "hash_2").agg(
                F.sum("change").alias("change"), F.count_if(F.col("change") == 1).alias("n"))
        else:
            rows = rows.withColumn("n", F.lit(1))
        changes.append(rows.agg(
            F.coalesce(F.sum("n"), F.lit(0)).alias("row_count"),
            F.coalesce(F.sum(F.greatest("change", F.lit(0))), F.lit(0)).alias("rows_added"),
            F.coalesce(F.sum(F.greatest(-F.col("change"), F.lit(0))), F.lit(0)).alias("rows_removed"),
        ).select(F.lit(version).alias("version"), F.lit(name).alias("table_name"), "row_count", "rows_added", "rows_removed"))
    return reduce(DataFrame.unionAll, changes)


def _hashed_rows(rows: DataFrame, change: int) -> DataFrame:
    """Two 64-bit hashes of each row. Hashes pass over NULLs, so these also cover which columns are NULL."""
    values = [*rows.columns, *[F.col(c).isNull() for c in rows.columns]]
    return rows.select(F.xxhash64(*values).alias("hash_1"), F.xxhash64(F.lit("second"), *values).alias("hash_2"),
                       F.lit(change).alias("change"))
