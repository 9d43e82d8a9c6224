"""Layer loads: landed files to bronze, bronze to silver, silver to gold.

Loads run table by table in a fixed order. Every write is a full refresh
whose row count is observed during the write (no second pass). The first
failure is logged and then raised; tables after it are not attempted.
Inputs are validated before any table is overwritten, so a failed bronze load
leaves the previous bronze tables in place; a rerun from the start after any
stop yields the same tables as an uninterrupted run.
"""

from __future__ import annotations

import time
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from goldleaf.plans import quality
from goldleaf.plans.gold import GOLD_VIEWS, publish_gold_views
from goldleaf.plans.silver import SILVER_BUILDS, StoredSilver
from goldleaf.schemas import BRONZE_DDL, SILVER_DDL, SOURCE_TABLES
from goldleaf.settings import Layers, RunClock
from goldleaf.sources import csv_lines
from goldleaf.sources.catalog import create_layers, full_refresh, table_scan, wall_clock
from goldleaf.sources.csv_files import read_landed_files
from goldleaf.sources.raw import CatalogTables, TableSet
from goldleaf.sources.scratch import stored_for_now

SILVER_LOG_DDL = "table_name STRING, rows_in BIGINT, rows_out BIGINT, status STRING, message STRING"
SILVER_RUN_LOG_DDL = f"{SILVER_LOG_DDL}, seconds DOUBLE, error_condition STRING, sql_state STRING"
BRONZE_TIMES_DDL = "table_name STRING, rows_loaded BIGINT, seconds DOUBLE"
GOLD_LOG_DDL = "view_name STRING, row_count BIGINT"
REFRESH_DDL = "layer STRING, table_name STRING, row_count BIGINT"
RESET_DDL = "layer STRING, table_name STRING, column_count INT, rows_before BIGINT, rows_after BIGINT"
LOAD_LOG_TABLE = "load_log"
REJECTS_TABLE = "load_rejects"
QUALITY_TABLE = "quality_report"


class LoadError(RuntimeError):
    """A layer load stopped; ``log`` holds what was logged up to the failure."""

    def __init__(self, message: str, log=None):
        super().__init__(message)
        self.log = log


def ensure_layers(spark: SparkSession, layers: Layers | None = None) -> Layers:
    """Create the layer databases and empty typed tables that do not exist yet."""
    return create_layers(spark, layers or Layers.from_session(spark), reset=False)


def reset_warehouse(spark: SparkSession, layers: Layers | None = None) -> DataFrame:
    """Drop the three layers with all they hold and create them anew; report the tables' rows before and after."""
    layers = ensure_layers(spark, layers)
    tables = [("bronze", layers.bronze, t) for t in BRONZE_DDL] + [("silver", layers.silver, t) for t in SILVER_DDL]
    before = [table_scan(spark, f"{db}.{t}").count() for _, db, t in tables]
    create_layers(spark, layers, reset=True)
    rows = []
    for (layer, db, table), n in zip(tables, before):
        new = table_scan(spark, f"{db}.{table}")
        rows.append((layer, table, len(new.columns), n, new.count()))
    return spark.createDataFrame(rows, RESET_DDL)


# --- bronze ---------------------------------------------------------------------

def load_bronze(spark: SparkSession, lines: DataFrame, layers: Layers | None = None,
                max_rejected: int = csv_lines.MAX_REJECTED_LINES) -> DataFrame:
    """Parse landed CSV lines into the six bronze tables; return the per-file log.

    Writes ``{bronze}.load_log`` and the quarantine ``{bronze}.load_rejects``
    first. When any file has more than ``max_rejected`` rejected lines, the load stops
    there (raising ``LoadError``) and the bronze tables keep their previous
    contents. Otherwise each bronze table is replaced by the loaded rows of
    all its files.

    The parsed lines are written once to the shared state folder, a folder for
    each target table, so each table's load reads only its own; they are removed
    after the load. How long each table took is kept in ``{bronze}.load_times``.
    """
    layers = ensure_layers(spark, layers)
    log_table = f"{layers.bronze}.{LOAD_LOG_TABLE}"
    with stored_for_now(csv_lines.stage_lines(lines), "parsed-lines", ["table_name"]) as staged:
        full_refresh(csv_lines.file_log(staged, max_rejected), log_table, csv_lines.LOG_DDL)
        full_refresh(csv_lines.rejected_lines(staged), f"{layers.bronze}.{REJECTS_TABLE}", csv_lines.REJECTS_DDL)
        log = table_scan(spark, log_table)
        failed = [r.file_path for r in log.where(F.col("status") == "failed").select("file_path").collect()]
        if failed:
            raise LoadError(f"bronze load failed: too many rejected lines in {', '.join(failed)}", log)
        times = []
        for table in BRONZE_DDL:
            started = time.perf_counter()
            rows = full_refresh(csv_lines.loaded_rows(staged, table), f"{layers.bronze}.{table}", BRONZE_DDL[table],
                                check_width=True)
            times.append((table, rows, time.perf_counter() - started))
    full_refresh(spark.createDataFrame(times, BRONZE_TIMES_DDL), f"{layers.bronze}.load_times", BRONZE_TIMES_DDL)
    return log


def load_csv_files(spark: SparkSession, folder: str, layers: Layers | None = None) -> DataFrame:
    """Load the CSV files below ``folder`` into the six bronze tables, by the rules of ``load_bronze``.

    Returns one row for each loaded line: the table, the file's path below the folder, the line number and the stored
    values as text. Files may be of any size.
    """
    lines = read_landed_files(spark, folder)
    load_bronze(spark, lines, layers)
    return csv_lines.traced_rows(csv_lines.stage_lines(lines))


# --- silver ---------------------------------------------------------------------

def refresh_silver_table(spark: SparkSession, name: str, df: DataFrame, layers: Layers | None = None) -> int:
    """Full refresh of ``{silver}.{name}``; returns the rows written."""
    layers = layers or Layers.from_session(spark)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {layers.silver}")
    return full_refresh(df, f"{layers.silver}.{name}", SILVER_DDL[name], check_width=True)


def _error_details(exc: Exception) -> tuple[str | None, str | None, str]:
    """Error condition, SQL state and message of a failure."""
    condition = getattr(exc, "getCondition", None) or getattr(exc, "getErrorClass", None)
    state = getattr(exc, "getSqlState", None)
    return (condition() if callable(condition) else None,
            state() if callable(state) else None,
            str(exc).strip() or type(exc).__name__)


def load_silver(spark: SparkSession, raw: TableSet, clock: RunClock | None = None, layers: Layers | None = None,
                tables: Iterable[str] = SOURCE_TABLES) -> DataFrame:
    """Refresh the silver tables from ``raw`` in load order; return the load log.

    Returned columns: table_name, rows_in, rows_out, status, message. Output
    rows are observed during the write; input rows are a count of the source
    table (answered from Parquet footers). The same rows, with seconds taken,
    error condition and SQL state, are written to ``{silver}.load_log``. On
    the first failure that table is logged as ``failed`` and ``LoadError`` is
    raised carrying the log; later tables are not attempted.
    """
    layers = layers or Layers.from_session(spark)
    clock = clock or RunClock.from_session(spark)
    log: list[tuple] = []
    failure: Exception | None = None
    for name in tables:
        started = time.perf_counter()
        try:
            source = raw.table(name)
            rows_in = source.count()
            rows_out = refresh_silver_table(spark, name, SILVER_BUILDS[name](source, clock), layers)
        except Exception as exc:
            condition, state, message = _error_details(exc)
            log.append((name, None, None, "failed", message, time.perf_counter() - started, condition, state))
            failure = exc
            break
        log.append((name, rows_in, rows_out, "loaded", None, time.perf_counter() - started, None, None))
    full_refresh(spark.createDataFrame(log, SILVER_RUN_LOG_DDL).withColumn("loaded_at", wall_clock(clock.loaded_at)),
                 f"{layers.silver}.{LOAD_LOG_TABLE}", f"{SILVER_RUN_LOG_DDL}, loaded_at TIMESTAMP_NTZ")
    result = spark.createDataFrame([row[:5] for row in log], SILVER_LOG_DDL)
    if failure is not None:
        raise LoadError(f"silver load failed at {log[-1][0]}", result) from failure
    return result


# --- gold -------------------------------------------------------------------------

def publish_gold(spark: SparkSession, layers: Layers | None = None) -> DataFrame:
    """Publish the three gold views over the silver tables and count their rows."""
    layers = layers or Layers.from_session(spark)
    names = publish_gold_views(spark, layers)
    rows = [(name.split(".")[-1], spark.table(name).count()) for name in names]
    return spark.createDataFrame(rows, GOLD_LOG_DDL)


# --- whole refresh ----------------------------------------------------------------

def warehouse_refresh(spark: SparkSession, lines: DataFrame, clock: RunClock | None = None,
                      layers: Layers | None = None) -> DataFrame:
    """Create missing layers, load bronze from landed lines, load silver, publish gold,
    write the quality report; return row counts per layer and table.

    Any failure stops the run after it is logged. Every step is a full
    refresh, so rerunning from the start after a stop gives the same tables.
    """
    layers = ensure_layers(spark, layers)
    clock = clock or RunClock.from_session(spark)
    bronze_log = load_bronze(spark, lines, layers)
    bronze = CatalogTables(spark, layers.bronze)
    silver_log = load_silver(spark, bronze, clock, layers)
    gold_log = publish_gold(spark, layers)
    stored = StoredSilver(spark, layers.silver, bronze, clock)
    report = quality.quality_report(quality.Inputs(stored))
    full_refresh(report, f"{layers.gold}.{QUALITY_TABLE}", quality.REPORT_DDL)

    bronze_counts = {r.table_name: r.n for r in bronze_log.groupBy("table_name")
                     .agg(F.sum("rows_loaded").alias("n")).collect()}
    rows = [("bronze", t, int(bronze_counts.get(t) or 0)) for t in SOURCE_TABLES]
    rows += [("silver", r.table_name, r.rows_out) for r in silver_log.collect()]
    rows += [("gold", r.view_name, r.row_count) for r in gold_log.collect()]
    return spark.createDataFrame(rows, REFRESH_DDL)


__all__ = [
    "GOLD_VIEWS",
    "LoadError",
    "ensure_layers",
    "load_bronze",
    "load_csv_files",
    "load_silver",
    "publish_gold",
    "refresh_silver_table",
    "reset_warehouse",
    "warehouse_refresh",
]
