"""Referential and duplicate checks across tables and layers.

They explain row counts of the star schema: lines that find no product or
customer, ERP rows that belong to nobody, keys that multiply dimension rows,
and sources that disagree. Large inputs are reduced by aggregation before any
join (e.g. sales are counted per key first), so joins move one row per key,
not one row per sales line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from goldleaf.functions import fold, impossible_yyyymmdd
from goldleaf.operators import duplicate_keys, has_match, without_match
from goldleaf.plans.gold import GoldTables
from goldleaf.plans.silver import SilverTables

RAW_SALES_DATES = ("sls_order_dt", "sls_ship_dt", "sls_due_dt")
GENDERS = ("Female", "Male")


def orphan_sales_products(silver: SilverTables, gold: GoldTables) -> DataFrame:
    """Sales product numbers (as written) matching no current product, with line counts.

    Lines are counted per written key first; only the distinct keys are then
    tested against the dimension. A NULL key is always an orphan.
    """
    per_key = silver.sales.groupBy("sls_prd_key").agg(F.count(F.lit(1)).alias("n"))
    products = gold.dim_product.select(fold("product_key").alias("k")).where(F.col("k").isNotNull()).distinct()
    return per_key.join(products, fold("sls_prd_key") == F.col("k"), "left_anti")


def orphan_sales_customers(raw_sales: DataFrame, silver: SilverTables) -> DataFrame:
    """Non-NULL sales customer ids that match no cleaned customer, with line counts.

    The cleaned customer table has exactly one row per distinct raw id, so the
    ids it holds are the raw ids; they are compared directly.
    """
    per_id = (raw_sales.where(F.col("sls_cust_id").isNotNull())
              .groupBy("sls_cust_id").agg(F.count(F.lit(1)).alias("n")))
    ids = silver.customers.select(F.col("cst_id").alias("k")).where(F.col("k").isNotNull())
    return per_id.join(ids, F.col("sls_cust_id") == F.col("k"), "left_anti")


def customers_missing_erp(silver: SilverTables) -> DataFrame:
    """Cleaned customers lacking a demographics row, a location row, or both."""
    c = silver.customers
    flagged = has_match(c, silver.demographics, F.col("cst_key"), F.col("cid"), "has_demographics")
    flagged = has_match(flagged, silver.locations, F.col("cst_key"), F.col("cid"), "has_location")
    return (flagged.where(~(F.col("has_demographics") & F.col("has_location")))
            .select(F.col("cst_id").alias("customer_id"), F.col("cst_key").alias("customer_number"),
                    "has_demographics", "has_location"))


def _customer_keys(silver: SilverTables) -> DataFrame:
    return silver.customers.select(fold("cst_key").alias("k")).where(F.col("k").isNotNull()).distinct()


def orphan_erp_demographics(silver: SilverTables) -> DataFrame:
    """Cleaned demographics rows whose customer number matches no cleaned customer."""
    d = silver.demographics
    return d.join(_customer_keys(silver), fold("cid") == F.col("k"), "left_anti").select("cid", "bdate", "gen")


def orphan_erp_locations(silver: SilverTables) -> DataFrame:
    """Cleaned location rows whose customer number matches no cleaned customer."""
    loc = silver.locations
    return loc.join(_customer_keys(silver), fold("cid") == F.col("k"), "left_anti").select("cid", "cntry")


def products_without_category(silver: SilverTables) -> DataFrame:
    """Current product versions whose category id matches no category row."""
    current = silver.products.where(F.col("prd_end_dt").isNull())
    missing = without_match(current, silver.categories, F.col("cat_id"), F.col("id"))
    return missing.select(F.col("prd_id").alias("product_id"), F.col("prd_key").alias("product_key"),
                          F.col("cat_id").alias("category_id"))


def duplicate_erp_keys(silver: SilverTables) -> DataFrame:
    """Customer numbers repeated in cleaned demographics or locations."""
    parts = []
    for source, df in (("demographics", silver.demographics), ("locations", silver.locations)):
        dups = duplicate_keys(df, fold("cid"), "cid", report=F.col("cid"))
        parts.append(dups.select(F.lit(source).alias("source"), "cid", "n"))
    return parts[0].unionByName(parts[1])


def fact_product_fanout(silver: SilverTables, gold: GoldTables) -> DataFrame:
    """Product numbers current under several dimension rows, and the extra fact rows they cause."""
    dim = gold.dim_product.where(F.col("product_key").isNotNull())
    shared = (dim.groupBy(fold("product_key").alias("k"))
              .agg(F.min("product_key").alias("product_key"), F.count(F.lit(1)).alias("n_matches"))
              .where(F.col("n_matches") > 1))
    lines = silver.sales.groupBy(fold("sls_prd_key").alias("k")).agg(F.count(F.lit(1)).alias("n_lines"))
    joined = shared.join(lines, "k", "left")
    n_lines = F.coalesce(F.col("n_lines"), F.lit(0)).cast("bigint")
    return joined.select("product_key", "n_matches", n_lines.alias("n_lines"),
                         (n_lines * (F.col("n_matches") - 1)).alias("extra_rows"))


def duplicate_sales_lines(raw_sales: DataFrame) -> DataFrame:
    """Raw sales lines identical in all nine columns that arrived more than once.

    Nearly all lines differ, so counting them where they are read would only fill memory; they are dealt out first.
    """
    cols = raw_sales.columns
    return (raw_sales.repartition(*cols).groupBy(*cols).agg(F.count(F.lit(1)).alias("n"))
            .where(F.col("n") > 1).select(*cols, "n"))


def gender_source_conflicts(silver: SilverTables) -> DataFrame:
    """Customers whose CRM and ERP genders are both stated and differ."""
    c, d = silver.customers.alias("c"), silver.demographics.alias("d")
    joined = c.join(d, fold("c.cst_key") == fold("d.cid"), "inner")
    conflict = (F.col("c.cst_gndr").isin(*GENDERS) & F.col("d.gen").isin(*GENDERS)
                & (F.col("c.cst_gndr") != F.col("d.gen")))
    return joined.where(conflict).select(
        F.col("c.cst_id").alias("customer_id"), F.col("c.cst_key").alias("customer_number"),
        F.col("c.cst_gndr").alias("crm_gender"), F.col("d.gen").alias("erp_gender"))


def check_customer_id(raw_customers: DataFrame) -> DataFrame:
    """Raw customer ids registered more than once, and the NULL id whenever present."""
    return duplicate_keys(raw_customers, F.col("cst_id"), "cst_id", include_null=True)


def check_impossible_dates(raw_sales: DataFrame) -> DataFrame:
    """Eight-character yyyymmdd values in raw sales that name no calendar day.

    The three date columns are unpivoted in one pass; each qualifying
    (row, column) becomes one row.
    """
    cells = F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in RAW_SALES_DATES
    ]))
    long = raw_sales.select("sls_ord_num", "sls_prd_key", cells)
    return long.where(impossible_yyyymmdd("value"))


def layer_row_reconciliation(silver: SilverTables) -> DataFrame:
    """Rows per source table in the raw and cleaned layers, and how many were dropped.

    All twelve counts are taken in one job: each is a global count (partial
    counts per task), and the silver side counts the actual cleaned
    DataFrames, so the comparison checks the transforms themselves.
    """
    parts = []
    for name in ("crm_cust_info", "crm_prd_info", "crm_sales_details", "erp_cust_az12", "erp_loc_a101",
                 "erp_px_cat_g1v2"):
        for layer, df in (("bronze", silver.raw.table(name)), ("silver", silver.table(name))):
            parts.append(df.agg(F.count(F.lit(1)).alias("n"))
                         .select(F.lit(name).alias("table_name"), F.lit(layer).alias("layer"), "n"))
    counts = parts[0]
    for p in parts[1:]:
        counts = counts.unionByName(p)
    by_table = counts.groupBy("table_name").agg(
        F.max(F.when(F.col("layer") == "bronze", F.col("n"))).alias("bronze_rows"),
        F.max(F.when(F.col("layer") == "silver", F.col("n"))).alias("silver_rows"))
    return by_table.withColumn("dropped", F.col("bronze_rows") - F.col("silver_rows"))
