"""Column functions on single values, including odd ones."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from goldleaf import functions as G


def one(spark, expr, value, ddl="x STRING"):
    return spark.createDataFrame([(value,)], ddl).select(expr.alias("r")).first().r


@pytest.mark.parametrize("value, expected", [
    ("s", "Single"), (" m ", "Married"), ("X", None), (None, None), ("Single", None)])
def test_marital_status(spark, value, expected):
    assert one(spark, G.decode_marital_status("x"), value) == expected


@pytest.mark.parametrize("value, expected", [
    ("M", "Mountain"), ("r ", "Road"), ("s", "other Sales"), (" T", "Touring"), ("Q", "n/a"), (None, "n/a")])
def test_product_line(spark, value, expected):
    assert one(spark, G.decode_product_line("x"), value) == expected


@pytest.mark.parametrize("value, expected", [
    ("female", "Female"), (" F", "Female"), ("MALE ", "Male"), ("", "n/a"), ("  ", "n/a"), ("U", "n/a"),
    (None, "n/a")])
def test_erp_gender(spark, value, expected):
    assert one(spark, G.decode_erp_gender("x"), value) == expected


@pytest.mark.parametrize("value, expected", [
    ("DE", "Germany"), (" us ", "United States"), ("Usa", "United States"), ("  ", "n/a"), (None, "n/a"),
    (" Österreich ", "Österreich"), ("\tFrance", "\tFrance")])
def test_country(spark, value, expected):
    assert one(spark, G.normalize_country("x"), value) == expected


@pytest.mark.parametrize("value, expected", [
    ("NASCU1", "CU1"), ("nasCU1", "CU1"), ("NASNASCU1", "NASCU1"), ("CU1", "CU1"), ("NA", "NA"), (None, None)])
def test_strip_prefix(spark, value, expected):
    assert one(spark, G.strip_prefix("x", "NAS"), value) == expected


@pytest.mark.parametrize("value, cat, key", [
    ("BK-MT-FR-0001000", "BK_MT", "FR-0001000"), ("ZZ", "ZZ", ""), ("AB-CD-", "AB_CD", ""), (None, None, None)])
def test_product_key_split(spark, value, cat, key):
    assert one(spark, G.derive_category_id("x"), value) == cat
    assert one(spark, G.derive_product_key("x"), value) == key


@pytest.mark.parametrize("value, expected", [
    (20240229, dt.date(2024, 2, 29)), (20230229, None), (0, None), (2024011, None), (-2023011, None),
    (None, None), (18991231, dt.date(1899, 12, 31))])
def test_int_to_date(spark, value, expected):
    assert one(spark, G.int_to_date("x"), value, "x INT") == expected


@pytest.mark.parametrize("value, expected", [
    (20230230, True), (-2023011, True), (20230001, True), (20240229, False), (2024011, False), (0, False),
    (None, False)])
def test_impossible_yyyymmdd(spark, value, expected):
    assert bool(one(spark, G.impossible_yyyymmdd("x"), value, "x INT")) == expected


@pytest.mark.parametrize("sales, qty, price, rep_sales, rep_price", [
    (90, 2, -50, 100, 45), (None, 2, 50, 100, 50), (-7, 2, None, None, -3), (100, 0, None, 100, None),
    (7, 2, None, 7, 3), (100, None, 50, 100, 50)])
def test_sales_repairs_read_raw_values(spark, sales, qty, price, rep_sales, rep_price):
    df = spark.createDataFrame([(sales, qty, price)], "sls_sales INT, sls_quantity INT, sls_price INT")
    r = df.select(G.repair_sales().alias("s"), G.repair_price().alias("p")).first()
    assert (r.s, r.p) == (rep_sales, rep_price)


@pytest.mark.parametrize("value, leading, either", [
    (" a", True, True), ("a ", False, True), ("  ", False, False), ("a", False, False), (None, None, None),
    ("\ta", False, False)])
def test_padded(spark, value, leading, either):
    assert one(spark, G.padded("x"), value) == leading
    assert one(spark, G.padded("x", trailing=True), value) == (either if value != "  " else True)


def test_fold_ignores_case_and_trailing_spaces_only(spark):
    df = spark.createDataFrame([("ab  ",), (" AB",), ("Ab",)], "x STRING")
    assert [r.k for r in df.select(G.fold("x").alias("k")).collect()] == ["AB", " AB", "AB"]


def test_prefer_source(spark):
    df = spark.createDataFrame([("Male", "Female"), ("n/a", "Female"), (None, None), (None, "n/a")],
                               "a STRING, b STRING")
    got = [r.g for r in df.select(G.prefer_source("a", "b").alias("g")).collect()]
    assert got == ["Male", "Female", "n/a", "n/a"]


def test_null_after(spark):
    df = spark.createDataFrame([(dt.date(2025, 1, 2),), (dt.date(2025, 1, 1),), (dt.date(1800, 1, 1),)], "d DATE")
    got = [r.d for r in df.select(G.null_after("d", dt.date(2025, 1, 1)).alias("d")).collect()]
    assert got == [None, dt.date(2025, 1, 1), dt.date(1800, 1, 1)]


def test_space_checks_flag_padded_raw_names(spark):
    from goldleaf.plans.quality import CHECKS_BY_NAME, Inputs
    check = CHECKS_BY_NAME["check_first_name_spaces"]
    df = spark.createDataFrame([(" Ana",), ("Bo ",), (None,)], "cst_firstname STRING")
    assert [r.cst_firstname for r in df.where(check.predicate(None)).collect()] == [" Ana"]
    assert Inputs is not None and F is not None


@pytest.mark.parametrize("birth, on, years, band", [
    (dt.date(2000, 1, 1), dt.date(2025, 1, 1), 25, "25-34"),
    (dt.date(2000, 1, 2), dt.date(2025, 1, 1), 24, "under 25"),
    (dt.date(2000, 2, 29), dt.date(2025, 2, 28), 24, "under 25"),
    (dt.date(1960, 1, 1), dt.date(2025, 1, 1), 65, "65 and over"),
    (None, dt.date(2025, 1, 1), None, "unknown")])
def test_age_bands(spark, birth, on, years, band):
    from goldleaf.plans.reports import age_band, full_years
    df = spark.createDataFrame([(birth, on)], "b DATE, o DATE")
    r = df.select(full_years(F.col("b"), F.col("o")).alias("y"), age_band(F.col("b"), F.col("o")).alias("a")).first()
    assert (r.y, r.a) == (years, band)


def test_int_to_date_can_fail_on_impossible_dates(spark):
    from pyspark.errors import PySparkException

    ok = spark.createDataFrame([(20240229,), (0,), (None,), (2024011,)], "x INT")
    assert [r.d for r in ok.select(G.int_to_date("x", on_invalid="error").alias("d")).collect()] == [
        dt.date(2024, 2, 29), None, None, None]
    bad = spark.createDataFrame([(20230230,)], "x INT")
    with pytest.raises(PySparkException):
        bad.select(G.int_to_date("x", on_invalid="error")).collect()


def test_join_operators_fold_keys_keep_unmatched_and_multiply(spark):
    from goldleaf.operators import enrich, has_match, without_match

    left = spark.createDataFrame([("k1",), ("K2 ",), (" k3",), (None,)], "lk STRING")
    right = spark.createDataFrame([("K1",), ("k1  ",), ("k2",), (None,)], "rk STRING")
    joined = enrich(left, right, F.col("lk"), F.col("rk"))
    got = sorted(((r.lk, r.rk) for r in joined.collect()), key=repr)
    assert got == sorted([("k1", "K1"), ("k1", "k1  "), ("K2 ", "k2"), (" k3", None), (None, None)], key=repr)
    flags = {r.lk: r.m for r in has_match(left, right, F.col("lk"), F.col("rk"), "m").collect()}
    assert flags == {"k1": True, "K2 ": True, " k3": False, None: False}
    missing = sorted((r.lk for r in without_match(left, right, F.col("lk"), F.col("rk")).collect()), key=repr)
    assert missing == sorted([" k3", None], key=repr)


def test_amounts_beyond_the_int_range_become_null(spark):
    df = spark.createDataFrame([(None, 2_000_000, 5_000), (7, 3, -2147483648), (None, 2, -5)],
                               "sls_sales int, sls_quantity int, sls_price int")
    found = df.select(G.repair_sales().alias("s"))
    assert found.dtypes == [("s", "int")]
    assert [r.s for r in found.collect()] == [None, None, 10]
