"""Table refreshes beside running readers, failed writes, and the reset of the layers."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from goldleaf import jobs
from goldleaf.plans.gold import read_gold
from goldleaf.plans.loads import load_silver, publish_gold
from goldleaf.schemas import BRONZE_DDL, SILVER_DDL
from goldleaf.settings import Layers
from goldleaf.sources import create_layers, full_refresh, table_scan
from goldleaf.sources.raw import RawTables
from tests.fixtures import TABLES, write_extracts

DDL = "id BIGINT, name STRING"


@pytest.fixture(scope="module")
def shelf(spark):
    spark.sql("CREATE DATABASE IF NOT EXISTS shelf")
    return "shelf.books"


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_a_reader_keeps_the_rows_it_began_with(spark, shelf):
    full_refresh(spark.createDataFrame([(1, "a"), (2, "b")], DDL), shelf, DDL)
    begun = table_scan(spark, shelf)
    other = spark.newSession()
    assert full_refresh(other.createDataFrame([(3, "c")], DDL), shelf, DDL) == 1
    assert _rows(begun) == [(1, "a"), (2, "b")]
    assert _rows(table_scan(spark, shelf)) == _rows(table_scan(other, shelf)) == [(3, "c")]
    assert _rows(table_scan(spark, shelf, {"name": "title"})) == [("c",)]
    assert table_scan(spark, shelf, ["id"]).columns == ["id"]


def test_a_failed_refresh_changes_nothing(spark, shelf):
    full_refresh(spark.createDataFrame([(1, "a")], DDL), shelf, DDL)
    broken = spark.range(100).select("id", F.when(F.col("id") > 50, F.raise_error(F.lit("broken off"))).otherwise("x").alias("name"))
    with pytest.raises(Exception, match="broken off"):
        full_refresh(broken, shelf, DDL)
    assert _rows(table_scan(spark, shelf)) == [(1, "a")]
    # A catalog that has forgotten the table finds its last complete rows.
    spark.sql(f"DROP TABLE {shelf}")
    from goldleaf.sources.catalog import ensure_table
    ensure_table(spark, shelf, DDL)
    assert _rows(table_scan(spark, shelf)) == [(1, "a")]


def test_a_planned_fact_survives_refreshes_by_others(spark, scratch):
    folder = write_extracts(spark, f"{scratch}/survives")
    planned = jobs.fact_sales(spark, folder)
    planned.explain()
    fewer = write_extracts(spark, f"{scratch}/fewer", {**TABLES, "crm_sales_details": TABLES["crm_sales_details"][:1]})
    other = spark.newSession()
    jobs.silver_sales(other, fewer)
    jobs.dim_customers(other, fewer)
    assert planned.count() == 11
    assert read_gold(spark, "fact_sales").count() == 1


def test_reset_drops_the_layers_and_nothing_else(spark, scratch, shelf):
    layers = Layers("bronze_r", "silver_r", "gold_r")
    folder = write_extracts(spark, f"{scratch}/reset")
    full_refresh(spark.createDataFrame([(7, "kept")], DDL), shelf, DDL)

    def loaded():
        create_layers(spark, layers)
        load_silver(spark, RawTables(spark, folder), layers=layers)
        return [tuple(r) for r in publish_gold(spark, layers).collect()]

    first = loaded()
    spark.sql("CREATE TABLE silver_r.notes AS SELECT 1 AS x")
    for _ in range(2):
        create_layers(spark, layers, reset=True)
        tables = {(db, r.tableName) for db in ("bronze_r", "silver_r", "gold_r") for r in spark.sql(f"SHOW TABLES IN {db}").collect()}
        assert tables == {("bronze_r", t) for t in BRONZE_DDL} | {("silver_r", t) for t in SILVER_DDL}
        assert all(spark.table(f"{db}.{t}").count() == 0 for db, t in tables)
    assert _rows(table_scan(spark, shelf)) == [(7, "kept")]
    assert loaded() == first
