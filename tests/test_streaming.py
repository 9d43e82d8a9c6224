"""Streaming loads: the final table equals the batch build, whatever the stops."""

import datetime as dt

import pytest

from goldleaf import jobs, streaming
from goldleaf.plans.silver import SilverTables
from goldleaf.sources.raw import RawTables
from goldleaf.schemas import BRONZE_DDL


def _split(spark, data_dir, scratch, table, parts):
    """Copy a sample table into a folder of ``parts`` files, to arrive one by one."""
    src = spark.read.parquet(f"{data_dir}/odd/{table}.parquet")
    folder = f"{scratch}/stream_{table}"
    chunks = src.randomSplit([1.0] * parts, seed=7)
    return folder, [c for c in chunks]


def _append(chunk, folder, table):
    chunk.coalesce(1).write.mode("append").parquet(f"{folder}/{table}.parquet")


def _without_stamp(df):
    cols = [c for c in df.columns if c != "dwh_create_date"]
    return sorted((tuple(r) for r in df.select(cols).collect()), key=repr)


def test_customer_upsert_equals_batch_winners(spark, data_dir, scratch):
    folder, chunks = _split(spark, data_dir, scratch, "crm_cust_info", 3)
    for chunk in chunks:
        _append(chunk, folder, "crm_cust_info")
        streaming.customer_upsert_stream(spark, folder)
    final = streaming.customer_upsert_stream(spark, folder)
    expected = SilverTables(RawTables(spark, folder)).customers
    assert _without_stamp(final) == _without_stamp(expected)


def test_customer_upsert_late_older_registration_does_not_win(spark, scratch):
    folder = f"{scratch}/stream_late"
    # Made-up registrations: the older one arrives after the newer one.
    newer = [(1, "K1", "New", "A", "M", "F", dt.date(2024, 5, 1))]
    older = [(1, "K1", "Old", "A", "S", "M", dt.date(2020, 1, 1)), (None, "K9", "x", "y", None, None, None)]
    spark.createDataFrame(newer, BRONZE_DDL["crm_cust_info"]).write.mode("append").parquet(
        f"{folder}/crm_cust_info.parquet")
    streaming.customer_upsert_stream(spark, folder)
    spark.createDataFrame(older, BRONZE_DDL["crm_cust_info"]).write.mode("append").parquet(
        f"{folder}/crm_cust_info.parquet")
    final = {r.cst_id: r for r in streaming.customer_upsert_stream(spark, folder).collect()}
    assert final[1].cst_firstname == "New" and final[1].cst_marital_status == "Married"
    assert final[None].cst_key == "K9"


@pytest.mark.parametrize("name", ["incremental_sales_load", "customer_upsert_stream"])
def test_jobs_read_whole_sample(spark, data_dir, name):
    out = getattr(jobs, name)(spark, f"{data_dir}/sf0.001")
    assert out.count() > 0


def test_customer_upsert_rewrites_only_touched_buckets(spark, scratch):
    from pyspark.sql import functions as F

    from goldleaf.streaming.customers import STATE_DDL, customer_upsert_stream

    folder = f"{scratch}/stream_buckets"
    # Made-up registrations: many customers first, then one late change.
    first = [(i, f"K{i}", "A", "B", "S", "F", dt.date(2020, 1, 1)) for i in range(200)]
    spark.createDataFrame(first, BRONZE_DDL["crm_cust_info"]).write.mode("append").parquet(
        f"{folder}/crm_cust_info.parquet")
    customer_upsert_stream(spark, folder, state=f"{folder}/state", checkpoint=f"{folder}/cp", buckets=16)
    change = [(7, "K7", "New", "B", "M", "M", dt.date(2024, 1, 1))]
    spark.createDataFrame(change, BRONZE_DDL["crm_cust_info"]).write.mode("append").parquet(
        f"{folder}/crm_cust_info.parquet")
    final = customer_upsert_stream(spark, folder, state=f"{folder}/state", checkpoint=f"{folder}/cp", buckets=16)
    versions = spark.read.schema(STATE_DDL).parquet(f"{folder}/state")
    per_batch = {r.batch_id: r.n for r in versions.groupBy("batch_id").agg(
        F.countDistinct("bucket").alias("n")).collect()}
    assert sorted(per_batch.values()) == [1, 16]
    rows = {r.cst_id: r for r in final.collect()}
    assert len(rows) == 200 and rows[7].cst_firstname == "New"
