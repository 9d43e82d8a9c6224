"""Customer history and scores, baskets, margins, the cleaning log and lasting keys, on made-up extracts worked out by hand."""

import datetime as dt
import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from goldleaf import jobs
from goldleaf.operators import count_below
from goldleaf.plans.keyed_star import keyed_fact, refresh_keyed_star
from goldleaf.plans.silver import SilverTables
from goldleaf.settings import Layers
from goldleaf.sources import create_layers, table_scan
from goldleaf.sources.raw import RawTables
from tests.fixtures import TABLES, D, T, write_extracts


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_customer_history_starts_a_version_at_each_change(spark, scratch):
    made = [
        (1, "K1", "Ana", "Ruiz", "S", "F", None), (1, "K1", "Ana ", "Ruiz", "s", "f", D(2020, 1, 1)),  # one version once cleaned
        (1, "K1", "Ana", "Ruiz", "M", "F", D(2021, 1, 1)), (1, "K1", "Ana", "Ruiz", "M", "F", D(2021, 1, 1)),
        (1, "K1", "Ana", "Ruiz", "M", "F", D(2022, 1, 1)),
        (1, "K1", "Ana", "Ruiz", "S", "F", D(2023, 1, 1)),  # a value that returns
        (2, "K2", "Bo", None, None, None, D(2020, 5, 5)), (2, "K2", "Abo", None, None, None, D(2020, 5, 5)),  # a tie
        (None, "K3", "No", "Id", None, None, D(2020, 1, 1))]
    folder = write_extracts(spark, f"{scratch}/history", {"crm_cust_info": made})
    assert rows(jobs.customer_history(spark, folder)) == sorted([
        (1, "K1", "Ana", "Ruiz", "Single", "Female", None, D(2021, 1, 1)),
        (1, "K1", "Ana", "Ruiz", "Married", "Female", D(2021, 1, 1), D(2023, 1, 1)),
        (1, "K1", "Ana", "Ruiz", "Single", "Female", D(2023, 1, 1), None),
        (2, "K2", "Abo", None, None, None, D(2020, 5, 5), None)], key=repr)


@pytest.mark.parametrize("ranges", [3, 1000])
def test_count_below_matches_plain_counts(spark, ranges):
    draw = random.Random(ranges)
    values = [draw.choice([None, 7, 7, 7, draw.randint(-50, 50)]) for _ in range(500)]
    found = count_below(spark.createDataFrame([(v,) for v in values], "v long"), "v", "below", ranges)
    known = [v for v in values if v is not None]
    assert dict(map(tuple, found.collect())) == {v: sum(w < v for w in known) for v in known}
    assert "SinglePartition" not in found.select("v")._jdf.queryExecution().optimizedPlan().toString()


def test_scores_compare_with_all_buyers(spark, scratch):
    customers = [(i, f"K{i}", "A", "B", None, None, D(2020, 1, 1)) for i in range(1, 8)]
    # Customers 1 to 5 buy once, later and for more each; 6 is like 5, and 7 has no dated order.
    sales = [(f"SO{i}", "P", i, 20240100 + min(i, 5), None, None, 10 * min(i, 5), 1, 10 * min(i, 5)) for i in range(1, 7)]
    sales += [("SO7", "P", 7, 0, None, None, 5, 1, 5), ("SO8", "P", 1, 20240101, None, None, None, None, None)]
    folder = write_extracts(spark, f"{scratch}/scores", {"crm_cust_info": customers, "crm_sales_details": sales})
    found = {r.customer_id: (r.orders, r.sales_amount, r.recency_score, r.frequency_score, r.monetary_score)
             for r in jobs.customer_rfm_scores(spark, folder).collect()}
    # Of six customers, w worse ones give 1 + 5w // 6.
    assert found == {1: (2, 10, 1, 5, 1), 2: (1, 20, 1, 1, 1), 3: (1, 30, 2, 1, 2), 4: (1, 40, 3, 1, 3), 5: (1, 50, 4, 1, 4),
                     6: (1, 50, 4, 1, 4)}


def test_baskets_match_plain_pair_counts(spark, scratch):
    draw = random.Random(4)
    sales = [(draw.choice([None, *(f"SO{i}" for i in range(60))]), draw.choice(["hot", "HOT ", "a", "B", "b  ", " b", "c", None]),
              1, None, None, None, 1, 1, 1) for _ in range(300)]
    orders = {}
    for line in sales:
        if line[0] is not None and line[1] is not None:
            orders.setdefault(line[0], set()).add(line[1].rstrip(" ").upper())
    single = Counter(p for basket in orders.values() for p in basket)
    pairs = Counter(pair for basket in orders.values() for pair in combinations(sorted(basket), 2))
    found = jobs.products_bought_together(spark, write_extracts(spark, f"{scratch}/baskets", {"crm_sales_details": sales})).collect()
    assert {(r.product_a, r.product_b): (r.orders_both, r.orders_a, r.orders_b) for r in found} == {
        (a, b): (n, single[a], single[b]) for (a, b), n in pairs.items()}
    assert all(abs(r.lift - r.orders_both * len(orders) / (r.orders_a * r.orders_b)) < 1e-9 for r in found)


def test_margin_uses_the_cost_of_the_order_date(spark, scratch):
    products = [(1, "BI-RB-R100", "Old", 10, "R", T(2020, 1, 1), None), (2, "BI-RB-R100", "New", 20, "R", T(2022, 1, 1), None),
                (3, "AC-HE-H1", "Twin", 5, "S", T(2020, 1, 1), None), (4, "CL-XX-H1", "Twin", 6, "S", T(2021, 1, 1), None)]
    sales = [("S1", "R100", 1, 20210101, None, None, 100, 2, 50), ("S2", "r100 ", 1, 20230101, None, None, 60, 2, 30),
             ("S2", "r100 ", 1, 20230101, None, None, 60, 2, 30), ("S3", "R100", 1, 20190101, None, None, 9, 1, 9),
             ("S4", "R100", 1, 20230101, None, None, 9, None, 9), ("S5", "H1", 1, 20200601, None, None, 8, 1, 8),
             ("S6", "H1", 1, 20210601, None, None, 8, 1, 8), ("S7", None, 1, 20210601, None, None, 8, 1, 8)]
    folder = write_extracts(spark, f"{scratch}/margin", {"crm_prd_info": products, "crm_sales_details": sales})
    assert rows(jobs.gross_margin_by_product(spark, folder)) == sorted([
        ("R100", 5, 3, 220, 100, 120), ("H1", 2, 1, 8, 5, 3), (None, 1, 0, None, None, None)], key=repr)


def test_cleaning_log_pairs_raw_and_clean_values(spark, scratch):
    found = rows(jobs.cleaning_change_log(spark, write_extracts(spark, f"{scratch}/log")))
    by_column = {}
    for table, column, raw, clean, n in found:
        by_column.setdefault((table, column), set()).add((raw, clean, n))
    # Registrations that lose against newer ones do not count.
    assert by_column["crm_cust_info", "cst_firstname"] == {(" Ana", "Ana", 1)}
    assert by_column["crm_cust_info", "cst_marital_status"] == {("m", "Married", 1), ("X", None, 1), ("S", "Single", 1)}
    assert by_column["crm_prd_info", "prd_cost"] == {(None, "0", 1)}
    assert by_column["crm_sales_details", "sls_order_dt"] == {("0", None, 1), ("2024011", None, 1)}
    assert by_column["crm_sales_details", "sls_price"] == {("-50", "50", 1), ("-50", "45", 1), (None, "3", 1), ("0", "50", 1),
                                                           (None, "-3", 1)}
    assert by_column["erp_cust_az12", "bdate"] == {("2025-01-02", None, 1)}
    assert by_column["erp_cust_az12", "cid"] == {("NASK001", "K001", 1), ("nasK002", "K002", 1)}
    assert by_column["erp_loc_a101", "cntry"] >= {("DE", "Germany", 1), (None, "n/a", 1), (" France ", "France", 1)}


def test_keys_last_over_refreshes(spark, scratch):
    layers = create_layers(spark, Layers("bronze_k", "silver_k", "gold_k"), reset=True)

    def refreshed(name, tables):
        fact = refresh_keyed_star(SilverTables(RawTables(spark, write_extracts(spark, f"{scratch}/{name}", tables))), layers)
        keys = {k: dict(map(tuple, table_scan(spark, f"gold_k.{k}_keys").collect())) for k in ("product", "customer")}
        assert all(len(set(found.values())) == len(found) for found in keys.values())
        return fact, keys

    fact, first = refreshed("keys1", TABLES)
    assert fact.count() == len(TABLES["crm_sales_details"])  # H200 stands for two products, which repeat no line
    products = TABLES["crm_prd_info"][:2] + [(90 + i, f"BI-RB-N{i}", "New", 1, "R", T(2024, 1, 1), None) for i in range(40)]
    sales = TABLES["crm_sales_details"] + [("SO99", "n7 ", 1, 20240101, None, None, 5, 1, 5)]
    fact, second = refreshed("keys2", {**TABLES, "crm_prd_info": products, "crm_sales_details": sales})
    assert all(second[k][value] == sk for k in first for value, sk in first[k].items())
    found = {r.order_number: r for r in fact.collect()}
    assert len(found) == len(sales)
    assert found["SO99"].product_sk == second["product"]["N7"] and found["SO99"].customer_sk == second["customer"][1]
    assert found["SO02"].product_sk is None  # no longer in the dimension
    assert found["SO07"].customer_sk is None and found["SO07"].product_sk is None
    dimension = table_scan(spark, "gold_k.product_dimension")
    assert dimension.where(F.col("product_sk").isNull() & F.col("product_key").isNotNull()).isEmpty()


def test_lines_meet_customers_before_they_carry_product_keys(spark, scratch):
    sales = SilverTables(RawTables(spark, write_extracts(spark, f"{scratch}/star"))).sales
    products, customers = spark.range(9).selectExpr("string(id) value", "id sk"), spark.range(9).selectExpr("id value", "id sk")
    plan = keyed_fact(sales, products, customers)._jdf.queryExecution().optimizedPlan().toString()
    joins = [line for line in plan.splitlines() if "Join LeftOuter" in line]  # the last join stands first
    assert ["sls_cust_id" in join for join in joins] == [False, True] and "sls_prd_key" in joins[0]
