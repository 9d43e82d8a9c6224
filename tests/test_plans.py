"""Physical plans: pushdown, limited windows, no Python in the hot path."""

import pytest

from goldleaf import jobs
from goldleaf.operators import count_below
from goldleaf.plans.silver import SilverTables
from goldleaf.sources.raw import RawTables
from tests.fixtures import write_extracts


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def silver(spark, data_dir):
    return SilverTables(RawTables(spark, f"{data_dir}/sf0.001"))


def test_customer_dedup_limits_rows_before_the_shuffle(silver):
    text = plan(silver.customers)
    assert "WindowGroupLimit" in text and "Partial" in text


@pytest.mark.parametrize("table", ["crm_sales_details", "erp_cust_az12", "erp_loc_a101", "erp_px_cat_g1v2"])
def test_row_wise_cleaning_does_not_shuffle(silver, table):
    assert "Exchange" not in plan(silver.table(table))


def test_checks_prune_columns_and_push_filters(spark, data_dir):
    text = plan(jobs.check_order_date(spark, f"{data_dir}/sf0.001"))
    assert "ReadSchema: struct<sls_order_dt:int>" in text
    assert "PushedFilters" in text and "sls_order_dt" in text


@pytest.mark.parametrize("name", [
    "fact_sales", "sales_by_category_year", "top_products_per_category", "quality_report",
    "approx_sales_quantiles_by_category", "sales_with_product_version", "column_null_profile"])
def test_no_python_evaluation(spark, data_dir, name):
    text = plan(getattr(jobs, name)(spark, f"{data_dir}/sf0.001"))
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_top_products_limit_before_shuffle(spark, data_dir):
    text = plan(jobs.top_products_per_category(spark, f"{data_dir}/sf0.001"))
    assert "WindowGroupLimit" in text


def test_sales_reports_aggregate_before_joining(spark, data_dir):
    df = jobs.sales_by_category_year(spark, f"{data_dir}/sf0.001")
    optimized = df._jdf.queryExecution().optimizedPlan().toString()
    join_at = optimized.find("Join LeftOuter")
    assert join_at > 0 and "Aggregate" in optimized[join_at:]


def test_neighbours_match_plain_window_with_a_hot_key(spark):
    import datetime as dt

    from pyspark.sql import Window
    from pyspark.sql import functions as F

    from goldleaf.operators import with_neighbours

    # Made-up versions: one key holds most rows; NULL keys, starts and values, ties and repeats included.
    day = lambda i: dt.datetime(2020, 1, 1) + dt.timedelta(days=i)
    rows = [("HOT", day(i // 2 * 9) if i % 11 else None, i % 7, i % 5 or None) for i in range(400)]
    rows += [(None, day(i), i, i) for i in range(60)] + [("a", day(1), 5, 5)] * 2 + [("b", None, 2, None), ("c", day(3), 1, 1)]
    df = spark.createDataFrame(rows, "k STRING, start TIMESTAMP_NTZ, tie INT, v INT")
    found = with_neighbours(df, F.col("k"), "start", ["tie", "v"], "v", "next", "previous")
    order = Window.partitionBy("k").orderBy(*[F.col(c).asc_nulls_first() for c in ("start", "tie", "v")])
    plain = df.withColumn("next", F.lead("start").over(order)).withColumn("previous", F.lag("v").over(order))
    assert sorted(map(tuple, found.collect()), key=repr) == sorted(map(tuple, plain.collect()), key=repr)


def test_fact_view_published_over_empty_tables_forces_no_broadcast(spark):
    from goldleaf.plans.gold import publish_gold_views
    from goldleaf.settings import Layers
    from goldleaf.sources import create_layers

    layers = create_layers(spark, Layers("empty_bronze", "empty_silver", "empty_gold"), reset=True)
    publish_gold_views(spark, layers)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        fact = spark.table("empty_gold.fact_sales")
        assert fact.count() == 0
        assert "BROADCAST" not in spark.sql("SHOW CREATE TABLE empty_gold.fact_sales").first()[0].upper()
        assert "BroadcastHashJoin" not in plan(fact)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_partitioned_fact_join_splits_a_hot_product(spark, scratch):
    import datetime as dt

    from goldleaf.plans.gold import GoldTables
    from goldleaf.plans.silver import SilverTables
    
    # Made-up extracts: product HOT carries a third of all sales lines.
    products = [(i, f"AB-CD-P{i:04d}", f"Product {i}", 10, "M", dt.datetime(2020, 1, 1), None) for i in range(40)]
    products.append((999, "AB-CD-HOT", "Hot product", 10, "M", dt.datetime(2020, 1, 1), None))
    sales = [(f"SO{i}", "HOT" if i % 3 == 0 else f"P{i % 40:04d}", i % 50, 20240101, 20240102, 20240110, 10, 1, 10)
             for i in range(30000)]
    customers = [(i, f"CU{i}", "A", "B", "S", "F", dt.date(2020, 1, 1)) for i in range(50)]
    tables = {"crm_prd_info": products, "crm_sales_details": sales, "crm_cust_info": customers,
              "erp_cust_az12": [], "erp_loc_a101": [], "erp_px_cat_g1v2": [("AB_CD", "Bikes", "Road", "Yes")]}
    folder = write_extracts(spark, f"{scratch}/hot_product", tables)
    settings = {
        "goldleaf.broadcastBudgetBytes": "0",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1024",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        fact = GoldTables(SilverTables(RawTables(spark, folder))).fact_sales
        rows = fact.collect()
        final = fact._jdf.queryExecution().executedPlan().toString()
    finally:
        for key in settings:
            spark.conf.unset(key)
    assert len(rows) == len(sales)
    assert "BroadcastHashJoin" not in final
    assert "skew=true" in final


@pytest.mark.parametrize("ranges", [2, 7, 8, 1000])
def test_smaller_values_are_counted_over_ranges(spark, ranges):
    values = [i * i % 97 for i in range(300)] + [None]
    found = count_below(spark.createDataFrame([(v,) for v in values], "v int"), "v", "below", ranges).collect()
    assert {r.v: r.below for r in found} == {v: sum(w < v for w in values[:-1]) for v in values[:-1]}


@pytest.mark.parametrize("name", ["fact_sales", "sales_with_product_version", "approx_sales_quantiles_by_category"])
def test_sales_lines_stream_past_hashed_products(spark, scratch, name):
    text = plan(getattr(jobs, name)(spark, write_extracts(spark, f"{scratch}/{name}")))
    assert "ShuffledHashJoin" in text and "SortMergeJoin" not in text


def test_customers_stream_past_hashed_demographics_and_locations(spark, scratch):
    text = plan(jobs.dim_customers(spark, write_extracts(spark, f"{scratch}/hashed_customers")))
    assert text.count("ShuffledHashJoin") >= 2 and "SortMergeJoin" not in text


@pytest.mark.parametrize("name", ["gross_margin_by_product"])
def test_lines_and_pairs_are_not_sorted_for_joins(spark, data_dir, name):
    text = plan(getattr(jobs, name)(spark, f"{data_dir}/sf0.001"))
    assert "ShuffledHashJoin" in text


def test_sales_lines_are_dealt_out_before_copies_are_counted(spark, data_dir):
    text = plan(jobs.duplicate_sales_lines(spark, f"{data_dir}/sf0.001"))
    assert text.rfind("HashAggregate") < text.rfind("Exchange hashpartitioning")
