"""The star schema as stored tables whose products and customers have lasting integer keys.

Keys are kept in two dictionaries, ``product_keys`` and ``customer_keys``. A
refresh only adds to them, so reports and extracts that hold a key stay valid. One
refresh runs at a time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from goldleaf.functions import fold
from goldleaf.plans.gold import GoldTables
from goldleaf.plans.silver import SilverTables
from goldleaf.schemas import GOLD_DDL
from goldleaf.settings import Layers
from goldleaf.sources.catalog import ensure_table, full_refresh, table_scan
from goldleaf.sources.scratch import stored

FACT_DDL = ("order_number STRING, product_number STRING, customer_id BIGINT, product_sk BIGINT, customer_sk BIGINT, "
            "order_date DATE, quantity INT, sales_amount INT")


def extend_keys(spark: SparkSession, table: str, kind: str, values: DataFrame) -> DataFrame:
    """Give every value of a one-column DataFrame that ``table`` lacks a number of its own; return the whole dictionary.

    New values are stored once and numbered where they lie: each task's rows follow those of the tasks before it.
    """
    ddl = f"value {kind}, sk BIGINT"
    ensure_table(spark, table, ddl)
    known = table_scan(spark, table)
    new = values.toDF("value").where("value is not null").distinct().join(known, "value", "left_anti")
    new = stored(new.withColumn("place", F.monotonically_increasing_id()), "new-keys")
    part = F.shiftright("place", 33).alias("part")
    counts = new.groupBy(part).agg(F.count(F.lit(1)).alias("n"), F.min("place").alias("first"))  # one row for each task
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    last = known.agg(F.coalesce(F.max("sk"), F.lit(0)).alias("last")).first()["last"]
    shifts = counts.select("part", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first") + last + 1).alias("shift"))
    numbered = new.withColumn("part", part).join(shifts, "part").select("value", (F.col("place") + F.col("shift")).alias("sk"))
    full_refresh(known.unionAll(numbered), table, ddl)
    return table_scan(spark, table)


def _with_key(rows: DataFrame, keys: DataFrame, value: Column, name: str) -> DataFrame:
    renamed = keys.select(F.col("value").alias("__value"), F.col("sk").alias(name))
    return rows.join(renamed, value == F.col("__value"), "left").drop("__value")


def keyed_fact(sales: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """Cleaned sales lines with the keys (``value``, ``sk``) of their product and customer.

    Customers outgrow a broadcast long before products do, so lines meet them first: what is shuffled then carries no
    product key yet.
    """
    fact = _with_key(sales, customers, F.col("sls_cust_id"), "customer_sk")
    return _with_key(fact, products, fold("sls_prd_key"), "product_sk").select(
        F.col("sls_ord_num").alias("order_number"), F.col("sls_prd_key").alias("product_number"),
        F.col("sls_cust_id").alias("customer_id"), "product_sk", "customer_sk", F.col("sls_order_dt").alias("order_date"),
        F.col("sls_quantity").alias("quantity"), F.col("sls_sales").alias("sales_amount"))


def refresh_keyed_star(silver: SilverTables, layers: Layers | None = None) -> DataFrame:
    """Refresh both dimensions, with keys, and the fact; return the stored fact.

    Rows of one product number (ignoring letter case and trailing spaces) or customer id share a key. The fact has one
    row for each cleaned sales line, whatever the dimensions repeat; its keys are NULL where a dimension lacks the value.
    """
    spark = silver.sales.sparkSession
    layers = layers or Layers.from_session(spark)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {layers.gold}")
    gold = GoldTables(silver)
    current = {}
    for name, view, column, value, kind in (
            ("product", "dim_product", "product_key", fold("product_key"), "STRING"),
            ("customer", "dim_customers", "customer_id", F.col("customer_id"), "BIGINT")):
        rows = stored(getattr(gold, view), f"{name}-rows")
        keys = extend_keys(spark, f"{layers.gold}.{name}_keys", kind, rows.select(value))
        ddl = f"{GOLD_DDL[view]}, {name}_sk BIGINT"
        full_refresh(_with_key(rows, keys, value, f"{name}_sk"), f"{layers.gold}.{name}_dimension", ddl)
        current[name] = table_scan(spark, f"{layers.gold}.{name}_dimension").where(f"{name}_sk is not null").select(
            value.alias("value"), F.col(f"{name}_sk").alias("sk")).groupBy("value").agg(F.max("sk").alias("sk"))  # repeats share one key
    full_refresh(keyed_fact(silver.sales, current["product"], current["customer"]), f"{layers.gold}.sales_fact", FACT_DDL)
    return table_scan(spark, f"{layers.gold}.sales_fact")
