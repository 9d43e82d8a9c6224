"""Analytic reports over the star schema and the cleaned tables.

Sales is the large table, and one product or customer may hold a large share
of its lines. Where a report's measures are counts and sums, lines are first
aggregated per join key (map-side partial aggregation absorbs hot keys), and
only then joined to a dimension, so the join moves one row per key instead of
one row per line. The result equals joining every line first, because counts
and sums distribute over the rows a repeated dimension key creates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from goldleaf.functions import fold
from goldleaf.operators import (
    approx_distinct_profile as approx_distinct_of,
    null_profile,
    top_n_per_group,
    valid_version_join,
)
from goldleaf.plans.gold import GoldTables
from goldleaf.plans.silver import SilverTables
from goldleaf.schemas import SOURCE_TABLES

TOP_PRODUCTS = 10
# Quantiles reported per category, and the sketch accuracy used for them
# (relative rank error 1/accuracy).
SALES_QUANTILES = (0.5, 0.9, 0.99)
QUANTILE_ACCURACY = 10_000


def _sum_by(df: DataFrame, keys: list, lines_col: str = "lines") -> DataFrame:
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias(lines_col),
        F.sum("sls_quantity").alias("quantity"),
        F.sum("sls_sales").alias("sales_amount"),
    )


def _roll_up(df: DataFrame, keys: list[str]) -> DataFrame:
    return df.groupBy(*keys).agg(
        F.sum("lines").cast("bigint").alias("lines"),
        F.sum("quantity").cast("bigint").alias("quantity"),
        F.sum("sales_amount").cast("bigint").alias("sales_amount"),
    )


def sales_by_category_year(silver: SilverTables, gold: GoldTables) -> DataFrame:
    """Lines, units and amount per product category (as stored) and order year."""
    per_key = _sum_by(silver.sales, [fold("sls_prd_key").alias("k"), F.year("sls_order_dt").alias("order_year")])
    categories = gold.dim_product.select(fold("product_key").alias("pk"), "category")
    joined = per_key.join(categories, F.col("k") == F.col("pk"), "left")
    return _roll_up(joined, ["category", "order_year"])


def sales_by_country_year(silver: SilverTables, gold: GoldTables) -> DataFrame:
    """Lines, units and amount per customer country and order year."""
    per_customer = _sum_by(silver.sales, ["sls_cust_id", F.year("sls_order_dt").alias("order_year")])
    countries = gold.dim_customers.select("customer_id", "country")
    joined = per_customer.join(countries, F.col("sls_cust_id") == F.col("customer_id"), "left")
    return _roll_up(joined, ["country", "order_year"])


def top_products_per_category(silver: SilverTables, gold: GoldTables, n: int = TOP_PRODUCTS) -> DataFrame:
    """The ``n`` current products with the highest sales amount in each category."""
    per_key = silver.sales.groupBy(fold("sls_prd_key").alias("k")).agg(F.sum("sls_sales").alias("amount"))
    dim = gold.dim_product
    scored = dim.join(per_key, fold("product_key") == F.col("k"), "left").select(
        "category", "product_id", "product_key", "product_name",
        F.coalesce(F.col("amount"), F.lit(0)).cast("bigint").alias("sales_amount"))
    order = [F.col("sales_amount").desc(), F.col("product_key").asc_nulls_first(),
             F.col("product_id").asc_nulls_first()]
    top = top_n_per_group(scored, ["category"], order, n)
    return top.select("category", "rank", "product_id", "product_key", "product_name", "sales_amount")


def customer_order_summary(silver: SilverTables) -> DataFrame:
    """Orders, lines, amount and first/last order date per customer with sales."""
    per_customer = (silver.sales.where(F.col("sls_cust_id").isNotNull()).groupBy("sls_cust_id").agg(
        F.count_distinct("sls_ord_num").alias("orders"),
        F.count(F.lit(1)).alias("lines"),
        F.sum("sls_sales").alias("sales_amount"),
        F.min("sls_order_dt").alias("first_order_date"),
        F.max("sls_order_dt").alias("last_order_date"),
    ))
    customers = silver.customers.where(F.col("cst_id").isNotNull()).select("cst_id", "cst_key")
    joined = customers.join(per_customer, F.col("cst_id") == F.col("sls_cust_id"), "inner")
    return joined.select(
        F.col("cst_id").alias("customer_id"), F.col("cst_key").alias("customer_number"),
        "orders", "lines", F.col("sales_amount").cast("bigint").alias("sales_amount"),
        "first_order_date", "last_order_date")


def sales_with_product_version(silver: SilverTables) -> DataFrame:
    """Each sales line with the product version(s) valid on its order date.

    Versions are hashed and lines stream past them unsorted, so the lines of a hot product take no memory.
    """
    s = silver.sales
    p = silver.products.select(
        F.col("prd_key").alias("v_key"), "prd_id", "prd_nm", "prd_cost", "prd_start_dt", "prd_end_dt")
    joined = valid_version_join(
        s, p.hint("shuffle_hash"), fold("sls_prd_key"), fold("v_key"), F.col("sls_order_dt"),
        F.col("prd_start_dt"), F.col("prd_end_dt"))
    return joined.select(
        F.col("sls_ord_num").alias("order_number"), F.col("sls_prd_key").alias("product_key"),
        F.col("sls_order_dt").alias("order_date"), F.col("prd_id").alias("product_id"),
        F.col("prd_nm").alias("product_name"), F.col("prd_cost").alias("cost"),
        F.col("sls_sales").alias("sales_amount"))


def _each_raw_table(raw, profile) -> DataFrame:
    parts = [profile(raw.table(name), name) for name in SOURCE_TABLES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def column_null_profile(raw) -> DataFrame:
    """Rows, NULLs and blanks for every column of the six raw tables."""
    return _each_raw_table(raw, null_profile)


def approx_distinct_profile(raw) -> DataFrame:
    """Approximate distinct non-NULL values for every column of the six raw tables."""
    return _each_raw_table(raw, approx_distinct_of)


def sales_by_month(silver: SilverTables) -> DataFrame:
    """Orders, lines, units and amount per order month (first day of the month)."""
    return silver.sales.groupBy(F.trunc("sls_order_dt", "month").alias("order_month")).agg(
        F.count_distinct("sls_ord_num").alias("orders"),
        F.count(F.lit(1)).alias("lines"),
        F.sum("sls_quantity").cast("bigint").alias("quantity"),
        F.sum("sls_sales").cast("bigint").alias("sales_amount"),
    )


def shipping_lead_time_by_month(silver: SilverTables) -> DataFrame:
    """Days from order to shipment per order month; lines shipped before ordering counted apart."""
    s = silver.sales.where(F.col("sls_order_dt").isNotNull() & F.col("sls_ship_dt").isNotNull())
    days = F.datediff("sls_ship_dt", "sls_order_dt")
    on_time = F.when(days >= 0, days)
    return s.groupBy(F.trunc("sls_order_dt", "month").alias("order_month")).agg(
        F.count_if(days >= 0).alias("shipped_lines"),
        F.avg(on_time).alias("avg_days"),
        F.max(on_time).alias("max_days"),
        F.count_if(days < 0).alias("early_lines"),
    )


def product_count_by_category(gold: GoldTables) -> DataFrame:
    """Current catalog size and average unit cost per category and subcategory."""
    return gold.dim_product.groupBy("category", "subcategory").agg(
        F.count(F.lit(1)).alias("current_products"),
        F.avg("cost").alias("avg_cost"),
    )


def approx_sales_quantiles_by_category(silver: SilverTables, gold: GoldTables,
                                       quantiles=SALES_QUANTILES, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median, 90th and 99th percentile of line amounts per category.

    Quantiles come from a mergeable sketch (``percentile_approx``): each task
    summarises its lines per category, and only the sketches are shuffled, so
    a category with most of the lines costs no more than a small one. Lines
    stream past the hashed products unsorted.
    """
    lines = silver.sales.where(F.col("sls_sales").isNotNull()).select(
        fold("sls_prd_key").alias("k"), "sls_sales")
    categories = gold.dim_product.select(fold("product_key").alias("pk"), "category")
    joined = lines.join(categories.hint("shuffle_hash"), F.col("k") == F.col("pk"), "left")
    agg = joined.groupBy("category").agg(
        F.count("sls_sales").alias("n"),
        F.percentile_approx("sls_sales", list(quantiles), accuracy).alias("q"))
    names = [f"p{round(q * 100)}" for q in quantiles]
    return agg.select("category", "n", *[F.col("q")[i].cast("int").alias(nm) for i, nm in enumerate(names)])


# Upper bounds (exclusive) of the customer age bands, in full years, and labels.
AGE_BANDS = ((25, "under 25"), (35, "25-34"), (45, "35-44"), (55, "45-54"), (65, "55-64"))
OLDEST_BAND = "65 and over"
UNKNOWN_AGE = "unknown"


def full_years(birth: Column, on: Column) -> Column:
    """Completed years of age on date ``on`` for birth date ``birth``."""
    before_birthday = (F.month(on) * 100 + F.dayofmonth(on)) < (F.month(birth) * 100 + F.dayofmonth(birth))
    return F.year(on) - F.year(birth) - F.when(before_birthday, 1).otherwise(0)


def age_band(birth: Column, on: Column) -> Column:
    """Age band label of a birth date on a given day; ``unknown`` without a birth date."""
    age = full_years(birth, on)
    band = F.when(birth.isNull(), F.lit(UNKNOWN_AGE))
    for upper, label in AGE_BANDS:
        band = band.when(age < upper, F.lit(label))
    return band.otherwise(F.lit(OLDEST_BAND))


def sales_by_age_band(silver: SilverTables, gold: GoldTables) -> DataFrame:
    """Lines, units and amount per customer age band at the reporting cut-off.

    Lines combine with customer dimension rows as in the country report;
    lines without a customer, or customers without a birth date, fall in
    ``unknown``. Sales are summed per customer id before the join.
    """
    per_customer = _sum_by(silver.sales, ["sls_cust_id"])
    as_of = F.lit(silver.clock.as_of)
    bands = gold.dim_customers.select("customer_id", age_band(F.col("birthdate"), as_of).alias("age_band"))
    joined = per_customer.join(bands, F.col("sls_cust_id") == F.col("customer_id"), "left")
    joined = joined.withColumn("age_band", F.coalesce("age_band", F.lit(UNKNOWN_AGE)))
    return _roll_up(joined, ["age_band"])


def sales_by_product_line_year(silver: SilverTables, gold: GoldTables) -> DataFrame:
    """Lines, units and amount per product line of the current product and order year."""
    per_key = _sum_by(silver.sales, [fold("sls_prd_key").alias("k"), F.year("sls_order_dt").alias("order_year")])
    lines = gold.dim_product.select(fold("product_key").alias("pk"), "product_line")
    joined = per_key.join(lines, F.col("k") == F.col("pk"), "left")
    return _roll_up(joined, ["product_line", "order_year"])


def customers_by_country_gender(gold: GoldTables) -> DataFrame:
    """Customer dimension rows per country and gender, with distinct customer numbers."""
    return gold.dim_customers.groupBy("country", "gender").agg(
        F.count(F.lit(1)).alias("customers"),
        F.count_distinct("customer_number").alias("customer_numbers"),
    )


def sales_by_product_version(silver: SilverTables) -> DataFrame:
    """Lines, units and amount per distinct product version, over its validity period.

    A line counts for every version of its product number (ignoring case and
    trailing spaces) valid on its order date; versions without lines show 0
    lines. Lines are first summed per product number and order day, so the
    range join moves one row per product and day, however many lines a hot
    product has.
    """
    per_day = _sum_by(silver.sales.where(F.col("sls_order_dt").isNotNull()),
                      [fold("sls_prd_key").alias("k"), F.col("sls_order_dt").alias("d")])
    versions = silver.products.select(
        F.col("prd_id").alias("product_id"), F.col("prd_key").alias("product_key"),
        F.col("prd_start_dt").alias("start_date"), F.col("prd_end_dt").alias("end_date")).distinct()
    joined = valid_version_join(versions, per_day, fold("product_key"), F.col("k"), F.col("d"),
                                F.col("start_date"), F.col("end_date"))
    keys = ["product_id", "product_key", "start_date", "end_date"]
    return joined.groupBy(*keys).agg(
        F.coalesce(F.sum("lines"), F.lit(0)).cast("bigint").alias("lines"),
        F.sum("quantity").cast("bigint").alias("quantity"),
        F.sum("sales_amount").cast("bigint").alias("sales_amount"),
    )


def repaired_sales_by_product(raw_sales: DataFrame) -> DataFrame:
    """Share of raw sales lines per product number whose amount or price the cleaning repairs.

    Product numbers compare ignoring case and trailing spaces and show their
    smallest spelling; NULL numbers form one row. A line counts as repaired
    when the silver rules replace its amount (NULL, not positive, or not
    quantity times absolute price) or its price (NULL or not positive).
    One aggregate with map-side partial counts.
    """
    sales, qty, price = F.col("sls_sales"), F.col("sls_quantity"), F.col("sls_price")
    amount_repaired = sales.isNull() | (sales <= 0) | (sales != qty.cast("long") * F.abs(price.cast("long")))
    price_repaired = price.isNull() | (price <= 0)
    counted = raw_sales.groupBy(fold("sls_prd_key").alias("k")).agg(
        F.min("sls_prd_key").alias("sls_prd_key"),
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.coalesce(amount_repaired, F.lit(False)) | price_repaired).alias("repaired_lines"),
    )
    return counted.select("sls_prd_key", "lines", "repaired_lines",
                          (F.col("repaired_lines") / F.col("lines")).alias("repaired_share"))


def customer_cohort_sales(silver: SilverTables) -> DataFrame:
    """Customers with lines, lines and amount per registration-year cohort and order year.

    Lines whose customer id matches a cleaned customer count; the cohort is
    the year of that customer's (newest) registration date, NULL when it has
    none, and NULL order dates form their own order year. Sales are summed per
    customer and year first, so each joined row is one customer-year.
    """
    per_customer = _sum_by(silver.sales.where(F.col("sls_cust_id").isNotNull()),
                           ["sls_cust_id", F.year("sls_order_dt").alias("order_year")])
    cohorts = silver.customers.where(F.col("cst_id").isNotNull()).select(
        "cst_id", F.year("cst_create_date").alias("cohort_year"))
    joined = per_customer.join(cohorts, F.col("sls_cust_id") == F.col("cst_id"), "inner")
    return joined.groupBy("cohort_year", "order_year").agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum("lines").cast("bigint").alias("lines"),
        F.sum("sales_amount").cast("bigint").alias("sales_amount"),
    )
