"""Approximate profiles against exact answers computed by brute force."""

import pytest
from pyspark.sql import functions as F

from goldleaf import jobs
from goldleaf.sources.raw import RawTables

SAMPLES = ("sf0.01", "odd")


@pytest.mark.parametrize("sample", SAMPLES)
def test_distinct_estimates_within_five_percent(spark, data_dir, sample):
    folder = f"{data_dir}/{sample}"
    est = {(r.table_name, r.column_name): r.distinct_estimate
           for r in jobs.approx_distinct_profile(spark, folder).collect()}
    raw = RawTables(spark, folder)
    for (table, column), value in est.items():
        exact = raw.table(table).select(column).where(F.col(column).isNotNull()).distinct().count()
        assert abs(value - exact) <= 0.05 * exact, (table, column, value, exact)


@pytest.mark.parametrize("sample", SAMPLES)
def test_sales_quantiles_rank_bounds(spark, data_dir, sample):
    from goldleaf.functions import fold
    from goldleaf.plans.gold import GoldTables
    from goldleaf.plans.silver import SilverTables

    folder = f"{data_dir}/{sample}"
    result = {r.category: r for r in jobs.approx_sales_quantiles_by_category(spark, folder).collect()}
    silver = SilverTables(RawTables(spark, folder))
    dim = GoldTables(silver).dim_product.select(fold("product_key").alias("pk"), "category")
    lines = silver.sales.where("sls_sales IS NOT NULL").select(fold("sls_prd_key").alias("k"), "sls_sales")
    joined = lines.join(dim, F.col("k") == F.col("pk"), "left")
    values: dict = {}
    for r in joined.select("category", "sls_sales").collect():
        values.setdefault(r.category, []).append(r.sls_sales)
    assert set(values) == set(result)
    for cat, vals in values.items():
        vals.sort()
        n = len(vals)
        row = result[cat]
        assert row.n == n
        for q, got in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            ranks = [i + 1 for i, v in enumerate(vals) if v == got]
            assert ranks and min(abs(r - q * n) for r in ranks) <= 0.01 * n + 1, (cat, q, got)
