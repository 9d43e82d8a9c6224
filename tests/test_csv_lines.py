"""Parsing landed CSV lines into typed rows, with rejects and the per-file log."""

import datetime as dt

import pytest

from goldleaf.plans import loads
from goldleaf.settings import Layers


def lines(spark, path, texts):
    return spark.createDataFrame([(path, i + 1, t) for i, t in enumerate(texts)],
                                 "file_path STRING, line_no BIGINT, line STRING")


def test_failed_file_stops_before_bronze_is_overwritten(spark, scratch):
    layers = Layers(bronze="bronze_fail", silver="silver_fail", gold="gold_fail")
    good = lines(spark, "landing/b1/source_erp/LOC_A101.csv", ["h", "CU-1,DE", "CU-2,US"])
    loads.load_bronze(spark, good, layers)
    assert spark.table("bronze_fail.erp_loc_a101").count() == 2
    # Made-up file in which eleven lines have too many fields.
    bad = lines(spark, "landing/b2/source_erp/LOC_A101.csv", ["h", "CU-3,FR"] + [f"CU-{i},X,Y" for i in range(11)])
    with pytest.raises(loads.LoadError):
        loads.load_bronze(spark, bad, layers)
    log = spark.table("bronze_fail.load_log").first()
    assert (log.rows_rejected, log.status) == (11, "failed")
    assert spark.table("bronze_fail.load_rejects").count() == 11
    assert spark.table("bronze_fail.erp_loc_a101").count() == 2


def test_bronze_load_twice_equals_once(spark, data_dir):
    layers = Layers(bronze="bronze_twice", silver="silver_twice", gold="gold_twice")
    src = spark.read.parquet(f"{data_dir}/sf0.001/source_csv_lines.parquet")
    first = sorted(map(tuple, loads.load_bronze(spark, src, layers).collect()))
    count1 = spark.table("bronze_twice.crm_sales_details").count()
    second = sorted(map(tuple, loads.load_bronze(spark, src, layers).collect()))
    assert first == second
    assert spark.table("bronze_twice.crm_sales_details").count() == count1
