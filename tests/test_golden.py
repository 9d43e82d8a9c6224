"""Hand-worked extracts through every layer, against results worked out by hand."""

import datetime as dt

import pytest

from goldleaf import jobs
from goldleaf.plans import quality
from tests.fixtures import write_extracts

D = dt.date
STAMP = dt.datetime(2025, 1, 1)


@pytest.fixture(scope="module")
def extracts(spark, scratch):
    return write_extracts(spark, f"{scratch}/golden")


def rows(df, *cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=repr)


def test_silver_customers_keeps_newest_per_id(spark, extracts):
    out = jobs.silver_customers(spark, extracts)
    got = rows(out, "cst_id", "cst_key", "cst_firstname", "cst_lastname", "cst_marital_status", "cst_gndr",
               "cst_create_date", "dwh_create_date")
    assert got == sorted([
        (1, "K001", "Ana", "Ruiz", "Married", "Female", D(2024, 3, 1), STAMP),
        (2, "K002", "Bo", "Lee", None, None, D(2024, 2, 1), STAMP),
        (3, "K003", "Cy", "Diaz", "Single", "Male", D(2024, 2, 2), STAMP),
        (4, "K004", "Di", "Oka", None, None, None, STAMP),
        (None, "K901", None, None, None, None, D(2024, 1, 2), STAMP),
    ], key=repr)


def test_silver_products_rebuilds_history(spark, extracts):
    out = jobs.silver_products(spark, extracts)
    got = rows(out, "prd_id", "cat_id", "prd_key", "prd_cost", "prd_line", "prd_start_dt", "prd_end_dt")
    assert got == sorted([
        (10, "BI_RB", "R100", 500, "Road", D(2022, 1, 1), D(2023, 1, 1)),
        (11, "BI_RB", "R100", 0, "Road", D(2023, 1, 1), None),
        (12, "AC_HE", "H200", -5, "other Sales", D(2023, 1, 1), None),
        (13, "CL_XX", "H200", 7, "Touring", D(2023, 2, 1), None),
        (14, "BI_MB", "M300", 300, "Mountain", None, D(2023, 5, 1)),
        (14, "BI_MB", "M300", 320, "n/a", D(2023, 5, 1), None),
        (None, "ZZ", "", 0, "n/a", D(2023, 1, 1), None),
    ], key=repr)


def test_silver_sales_parses_and_repairs(spark, extracts):
    out = jobs.silver_sales(spark, extracts)
    got = rows(out, "sls_ord_num", "sls_order_dt", "sls_ship_dt", "sls_due_dt", "sls_sales", "sls_price")
    assert got == sorted([
        ("SO01", D(2022, 6, 1), D(2022, 6, 5), D(2022, 6, 10), 100, 50),
        ("SO02", None, None, None, 100, 50),
        ("SO03", None, D(2024, 2, 29), None, 100, 50),
        ("SO04", D(2024, 1, 20), None, D(2024, 1, 10), 100, 50),
        ("SO05", D(1899, 12, 31), None, D(2050, 1, 2), 100, 45),
        ("SO06", None, None, None, 7, 3),
        ("SO07", D(1900, 1, 1), None, D(2050, 1, 1), 0, 50),
        ("SO08", None, None, None, 100, None),
        ("SO09", None, None, None, None, -3),
        ("SO10", None, None, None, 100, 50),
    ], key=repr)


def test_silver_erp_tables(spark, extracts):
    demo = rows(jobs.silver_demographics(spark, extracts), "cid", "bdate", "gen")
    assert demo == sorted([("K001", D(1980, 5, 5), "Male"), ("K002", None, "Female"),
                           ("K003", D(1920, 1, 1), "n/a"), ("K777", D(2025, 1, 1), "n/a")], key=repr)
    loc = rows(jobs.silver_locations(spark, extracts), "cid", "cntry")
    assert loc == sorted([("K001", "Germany"), ("K002", "United States"), ("k003 ", "n/a"), ("K777", "n/a"),
                          ("K778", "France"), ("K779", "United States")], key=repr)


def test_dim_customers(spark, extracts):
    out = jobs.dim_customers(spark, extracts)
    got = rows(out, "customer_id", "customer_number", "country", "gender", "birthdate")
    assert got == sorted([
        (1, "K001", "Germany", "Female", D(1980, 5, 5)),
        (2, "K002", "United States", "Female", None),
        (3, "K003", "n/a", "Male", D(1920, 1, 1)),
        (4, "K004", None, "n/a", None),
        (None, "K901", None, "n/a", None),
    ], key=repr)


def test_dim_product_and_fact(spark, extracts):
    dim = jobs.dim_product(spark, extracts)
    assert sorted((r.product_id for r in dim.collect()), key=repr) == sorted([11, 12, 13, 14, None], key=repr)
    no_category = {r.product_id for r in dim.where("category IS NULL").collect()}
    assert no_category == {13, None}
    fact = jobs.fact_sales(spark, extracts)
    assert fact.count() == 11
    so01 = fact.where("order_number = 'SO01'").collect()
    assert [r.product_name for r in so01] == ["Racer2"]
    so07 = fact.where("order_number = 'SO07'").first()
    assert so07.product_name is None and so07.customer_number is None
    assert fact.where("order_number = 'SO08'").first().customer_number is None
    assert fact.where("order_number = 'SO06'").count() == 2


def test_quality_report_counts(spark, extracts):
    report = jobs.quality_report(spark, extracts)
    got = {r.check_name: r.n_rows for r in report.collect()}
    expected = [0, 0, 2, 1, 2, 6, 1, 3, 1, 1, 1, 9, 1, 3, 6, 1, 2, 3, 2, 4, 1]
    assert got == dict(zip([c.name for c in quality.CHECKS], expected))
    kinds = {r.check_name: (r.layer, r.table_name, r.kind) for r in report.collect()}
    assert kinds["profile_gender_integration"] == ("gold", "dim_customers", "profile")
    assert kinds["check_first_name_spaces"] == ("silver", "crm_cust_info", "violation")


def test_each_check_matches_its_report_count(spark, extracts):
    report = {r.check_name: r.n_rows for r in jobs.quality_report(spark, extracts).collect()}
    for check in quality.CHECKS:
        assert getattr(jobs, check.name)(spark, extracts).count() == report[check.name], check.name


def test_sales_consistency_is_sorted_with_nulls_first(spark, extracts):
    qty = [r.sls_quantity for r in jobs.check_sales_consistency(spark, extracts).collect()]
    assert qty[0] is None and qty[1:] == sorted(qty[1:])


def test_impossible_dates(spark, extracts, scratch):
    tables = {"crm_sales_details": [
        ("SO1", "P", 1, 20230230, 20231131, -2023011, 1, 1, 1),
        ("SO2", "P", 1, 20230001, 20240229, 0, 1, 1, 1),
        ("SO3", "P", 1, None, 12345, 20231301, 1, 1, 1),
    ]}
    folder = write_extracts(spark, f"{scratch}/impossible", tables)
    got = rows(jobs.check_impossible_dates(spark, folder), "sls_ord_num", "column_name", "value")
    assert got == sorted([("SO1", "sls_order_dt", 20230230), ("SO1", "sls_ship_dt", 20231131),
                          ("SO1", "sls_due_dt", -2023011), ("SO2", "sls_order_dt", 20230001),
                          ("SO3", "sls_due_dt", 20231301)], key=repr)


def test_layer_reconciliation(spark, extracts):
    got = {r.table_name: (r.bronze_rows, r.silver_rows, r.dropped)
           for r in jobs.layer_row_reconciliation(spark, extracts).collect()}
    assert got["crm_cust_info"] == (9, 5, 4)
    assert got["crm_sales_details"] == (10, 10, 0)


def test_reruns_give_the_same_tables(spark, extracts):
    first = sorted(map(tuple, jobs.silver_customers(spark, extracts).collect()), key=repr)
    second = sorted(map(tuple, jobs.silver_customers(spark, extracts).collect()), key=repr)
    assert first == second


@pytest.mark.parametrize("name", ["silver_customers", "top_products_per_category", "sales_by_country_year",
                                  "duplicate_erp_keys", "sales_with_product_version"])
def test_results_do_not_depend_on_partitioning(spark, data_dir, name):
    folder = f"{data_dir}/odd"
    results = []
    for partitions in ("3", "11"):
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
        try:
            results.append(sorted(map(tuple, getattr(jobs, name)(spark, folder).collect()), key=repr))
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert results[0] == results[1]


def test_silver_load_logs_then_raises_on_failure(spark, scratch):
    from goldleaf.plans import loads
    from goldleaf.settings import Layers
    from goldleaf.sources.raw import RawTables
    from tests.fixtures import TABLES

    # Made-up extracts in which one customer name is longer than the 50-character width.
    tables = dict(TABLES)
    tables["crm_cust_info"] = TABLES["crm_cust_info"] + [(9, "K009", "N" * 60, "Long", "S", "F", D(2024, 1, 1))]
    folder = write_extracts(spark, f"{scratch}/too_wide", tables)
    layers = Layers(bronze="bronze_w", silver="silver_w", gold="gold_w")
    with pytest.raises(loads.LoadError) as failed:
        loads.load_silver(spark, RawTables(spark, folder), layers=layers)
    logged = failed.value.log.collect()
    assert [(r.table_name, r.status) for r in logged] == [("crm_cust_info", "failed")]
    stored = spark.table("silver_w.load_log").first()
    assert stored.status == "failed" and "too long" in stored.message
    ok = loads.load_silver(spark, RawTables(spark, write_extracts(spark, f"{scratch}/fine")), layers=layers)
    assert [r.status for r in ok.collect()] == ["loaded"] * 6
    assert spark.table("silver_w.load_log").where("seconds >= 0").count() == 6


def test_fact_keeps_sales_rows_when_dimension_keys_are_unique(spark, scratch):
    from tests.fixtures import TABLES

    # Made-up extracts without repeated product numbers or ERP keys.
    tables = dict(TABLES)
    tables["crm_prd_info"] = [r for r in TABLES["crm_prd_info"] if r[0] != 13]
    folder = write_extracts(spark, f"{scratch}/unique_keys", tables)
    assert jobs.fact_sales(spark, folder).count() == len(TABLES["crm_sales_details"])


def test_load_stamp_does_not_depend_on_the_session_time_zone(spark, extracts):
    from goldleaf.plans.silver import SilverTables
    from goldleaf.sources.raw import RawTables

    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        stamps = {r.dwh_create_date for r in SilverTables(RawTables(spark, extracts)).customers.collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert stamps == {STAMP}
