"""Layer databases and tables in the session catalog.

Tables are Parquet tables. Each refresh writes its rows to a new folder below
the table's own, and only then does the table switch to it. So a reader that has
begun keeps the rows it began with, whoever refreshes meanwhile, and a write that
fails changes nothing. Older folders stay for such readers until an operator
removes them or the layers are reset. A catalog that forgets its tables between
processes finds the newest complete folder again.
"""

from __future__ import annotations

import datetime as dt
import time
from uuid import uuid4

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from goldleaf.schemas import BRONZE_DDL, SILVER_DDL, TEXT_WIDTH, schema_of
from goldleaf.settings import Layers


def _table_folder(spark: SparkSession, table: str) -> str:
    database, name = table.rsplit(".", 1)
    return f"{spark.catalog.getDatabase(database).locationUri.rstrip('/')}/{name}"


def _newest_version(spark: SparkSession, folder: str) -> str | None:
    """The last folder in ``folder`` that a refresh has completed."""
    jvm = spark.sparkContext._jvm
    done = jvm.org.apache.hadoop.fs.Path(f"{folder}/version-*/_SUCCESS")
    found = done.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(done)
    return max((str(status.getPath().getParent()) for status in found), default=None)


def switch_table(spark: SparkSession, table: str, ddl: str, folder: str) -> None:
    """Let ``table`` have the rows in ``folder`` from now on; create it if the catalog doesn't know it."""
    if spark.catalog.tableExists(table):
        spark.sql(f"ALTER TABLE {table} SET LOCATION '{folder}'")
        spark.catalog.refreshTable(table)
    else:
        spark.sql(f"CREATE TABLE {table} ({ddl}) USING parquet LOCATION '{folder}'")


def ensure_table(spark: SparkSession, table: str, ddl: str) -> None:
    """Create ``database.table`` unless the catalog knows it, over the rows it may already have."""
    if not spark.catalog.tableExists(table):
        folder = _table_folder(spark, table)
        found = _newest_version(spark, folder)
        if found is None:
            found = new_version(spark, table)
            spark.createDataFrame([], schema_of(ddl)).write.parquet(found)
        spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({ddl}) USING parquet LOCATION '{found}'")


def new_version(spark: SparkSession, table: str) -> str:
    """A folder for the next rows of ``table``; later ones sort after earlier ones."""
    return f"{_table_folder(spark, table)}/version-{time.time_ns():020d}-{uuid4().hex[:8]}"


def create_layers(spark: SparkSession, layers: Layers | None = None, reset: bool = False) -> Layers:
    """Create the three layer databases and the twelve typed tables if missing.

    With ``reset=True`` the three databases are dropped first, with all tables,
    views and stored rows in them; other databases are left alone.
    """
    layers = layers or Layers.from_session(spark)
    for db in (layers.bronze, layers.silver, layers.gold):
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {db}")
        if reset:
            spark.sql(f"DROP DATABASE {db} CASCADE")
            spark.sql(f"CREATE DATABASE {db}")
    for db, ddls in ((layers.bronze, BRONZE_DDL), (layers.silver, SILVER_DDL)):
        for table, ddl in ddls.items():
            ensure_table(spark, f"{db}.{table}", ddl)
    return layers


def conform_schema(df: DataFrame, schema: StructType, check_width: bool = True) -> DataFrame:
    """Columns of ``schema`` in its order and types.

    Text longer than the declared width raises at write time rather than being
    stored truncated, the same rule a ``VARCHAR(50)`` column enforces.
    """
    cols = []
    for field in schema.fields:
        c = F.col(field.name).cast(field.dataType)
        if check_width and isinstance(field.dataType, StringType):
            c = F.when(F.length(c) > TEXT_WIDTH,
                       F.raise_error(F.concat(F.lit(f"value too long for {field.name}: "), c))).otherwise(c)
        cols.append(c.alias(field.name))
    return df.select(*cols)


def wall_clock(moment: dt.datetime):
    """A ``TIMESTAMP_NTZ`` literal of ``moment``'s wall-clock time, whatever the time zones."""
    return F.lit(moment.replace(tzinfo=None).isoformat(sep=" ")).cast("timestamp_ntz")


def audit_stamp(df: DataFrame, loaded_at: dt.datetime, column: str = "dwh_create_date") -> DataFrame:
    """Add the run's load time to every row."""
    return df.withColumn(column, wall_clock(loaded_at))


def write_version(df: DataFrame, table: str, ddl: str, check_width: bool = False) -> tuple[str, int]:
    """Write ``df`` as a new version of ``table`` that nobody reads yet; return its folder and row count.

    Rows are conformed to ``ddl``; ``check_width`` also enforces the text width of layer tables. The count is
    observed while writing (no second pass over the data).
    """
    folder = new_version(df.sparkSession, table)
    observation = Observation()
    conform_schema(df, schema_of(ddl), check_width=check_width).observe(
        observation, F.count(F.lit(1)).alias("rows")).write.parquet(folder)
    return folder, int(observation.get["rows"])


def full_refresh(df: DataFrame, table: str, ddl: str, check_width: bool = False) -> int:
    """Replace the contents of ``table`` with ``df`` and return the rows written.

    Readers see either all old or all new rows. After a failed write the table is as it was. The table is created if
    it does not exist.
    """
    folder, rows = write_version(df, table, ddl, check_width)
    switch_table(df.sparkSession, table, ddl, folder)
    return rows


def publish_view(spark: SparkSession, name: str, select_sql: str) -> None:
    """Create or replace a permanent view, readable from every session."""
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS {select_sql}")


def table_scan(spark: SparkSession, table: str, columns: dict[str, str] | list[str] | None = None) -> DataFrame:
    """Read the current version of a table, optionally only some columns, optionally renamed (``{old: new}``)."""
    spark.catalog.refreshTable(table)  # another session may have switched it
    df = spark.table(table)
    if columns is None:
        return df
    if isinstance(columns, dict):
        return df.select(*[F.col(old).alias(new) for old, new in columns.items()])
    return df.select(*columns)
