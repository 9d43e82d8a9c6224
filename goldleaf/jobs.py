"""Runnable jobs: each takes a SparkSession and the folder of raw extracts.

The folder holds one Parquet dataset per raw table (``crm_cust_info.parquet``
and so on; ``source_csv_lines.parquet`` for landed CSV files). Every job reads
the whole tables it needs and returns a DataFrame. Jobs that publish data
(silver refreshes, gold views, loads) write to the session catalog's
``bronze``/``silver``/``gold`` databases before returning what they wrote.

The run clock (reporting cut-off and load stamp) comes from the session; see
``goldleaf.settings.RunClock``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from goldleaf import streaming
from goldleaf.plans import gold as gold_plans
from goldleaf.plans import change_log, customers, integrity, keyed_star, loads, products, quality, reports
from goldleaf.plans import silver as silver_plans
from goldleaf.plans.loads import ensure_layers, refresh_silver_table
from goldleaf.settings import Layers, RunClock
from goldleaf.sources import csv_lines, table_scan
from goldleaf.sources.raw import RawTables


def _silver(spark: SparkSession, source_dir: str) -> silver_plans.SilverTables:
    return silver_plans.SilverTables(RawTables(spark, source_dir), RunClock.from_session(spark))


def _gold(spark: SparkSession, source_dir: str) -> gold_plans.GoldTables:
    return gold_plans.GoldTables(_silver(spark, source_dir))


def _refresh(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    layers = Layers.from_session(spark)
    refresh_silver_table(spark, name, _silver(spark, source_dir).table(name), layers)
    return table_scan(spark, f"{layers.silver}.{name}")


# --- silver refreshes -------------------------------------------------------

def silver_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Refresh silver customers: newest registration per id, trimmed and decoded."""
    return _refresh(spark, source_dir, "crm_cust_info")


def silver_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Refresh silver products: split key, filled cost, decoded line, rebuilt validity."""
    return _refresh(spark, source_dir, "crm_prd_info")


def silver_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Refresh silver sales: parsed dates, repaired amounts and prices."""
    return _refresh(spark, source_dir, "crm_sales_details")


def silver_demographics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Refresh silver demographics: NAS prefix removed, future birth dates cleared."""
    return _refresh(spark, source_dir, "erp_cust_az12")


def silver_locations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Refresh silver locations: hyphens removed, countries standardised."""
    return _refresh(spark, source_dir, "erp_loc_a101")


def silver_categories(spark: SparkSession, source_dir: str) -> DataFrame:
    """Refresh the silver category lookup."""
    return _refresh(spark, source_dir, "erp_px_cat_g1v2")


# --- gold views ---------------------------------------------------------------

_VIEW_INPUTS = {
    "dim_customers": ("crm_cust_info", "erp_cust_az12", "erp_loc_a101"),
    "dim_product": ("crm_prd_info", "erp_px_cat_g1v2"),
    "fact_sales": ("crm_cust_info", "erp_cust_az12", "erp_loc_a101", "crm_prd_info", "erp_px_cat_g1v2",
                   "crm_sales_details"),
}


def _publish(spark: SparkSession, source_dir: str, view: str) -> DataFrame:
    layers = ensure_layers(spark)
    silver = _silver(spark, source_dir)
    for name in _VIEW_INPUTS[view]:
        refresh_silver_table(spark, name, silver.table(name), layers)
    gold_plans.publish_gold_views(spark, layers)
    return gold_plans.read_gold(spark, view, layers)


def dim_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Refresh its silver inputs and publish the customer dimension view."""
    return _publish(spark, source_dir, "dim_customers")


def dim_product(spark: SparkSession, source_dir: str) -> DataFrame:
    """Refresh its silver inputs and publish the product dimension view."""
    return _publish(spark, source_dir, "dim_product")


def fact_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Refresh all silver tables and publish the sales fact view over both dimensions."""
    return _publish(spark, source_dir, "fact_sales")


# --- quality checks -------------------------------------------------------------

def _check(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return quality.run_check(name, quality.Inputs(_silver(spark, source_dir)))


def check_first_name_spaces(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned first names that still begin with a space (empty after a correct load)."""
    return _check(spark, source_dir, "check_first_name_spaces")


def check_last_name_spaces(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned last names that still begin with a space (empty after a correct load)."""
    return _check(spark, source_dir, "check_last_name_spaces")


def check_product_id(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw product ids occurring more than once, and the NULL id whenever present."""
    return _check(spark, source_dir, "check_product_id")


def check_product_name_spaces(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw product names that begin with a space."""
    return _check(spark, source_dir, "check_product_name_spaces")


def check_product_cost(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw product costs that are negative or missing."""
    return _check(spark, source_dir, "check_product_cost")


def profile_product_line(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct raw product line codes, ignoring case and trailing spaces."""
    return _check(spark, source_dir, "profile_product_line")


def check_product_date_order(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw product versions whose stated end precedes their start."""
    return _check(spark, source_dir, "check_product_date_order")


def check_order_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw order dates outside 19000101..20500101 (0 shown as NULL)."""
    return _check(spark, source_dir, "check_order_date")


def check_ship_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw ship dates outside 19000101..20500101 (0 shown as NULL)."""
    return _check(spark, source_dir, "check_ship_date")


def check_due_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw due dates outside 19000101..20500101 (0 shown as NULL)."""
    return _check(spark, source_dir, "check_due_date")


def check_sales_date_order(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw sales lines ordered after their due date, as raw integers."""
    return _check(spark, source_dir, "check_sales_date_order")


def check_sales_consistency(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw lines whose amount, quantity and price disagree, with repaired values."""
    return _check(spark, source_dir, "check_sales_consistency")


def check_birth_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct cleaned birth dates before 1924-01-01 or after the cut-off."""
    return _check(spark, source_dir, "check_birth_date")


def profile_gender(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct cleaned ERP gender values."""
    return _check(spark, source_dir, "profile_gender")


def profile_country(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct raw countries, ignoring case and trailing spaces, sorted."""
    return _check(spark, source_dir, "profile_country")


def check_category_spaces(spark: SparkSession, source_dir: str) -> DataFrame:
    """Category rows whose category, subcategory or maintenance flag begins with a space."""
    return _check(spark, source_dir, "check_category_spaces")


def profile_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct raw category names, ignoring case and trailing spaces."""
    return _check(spark, source_dir, "profile_category")


def profile_subcategory(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct raw subcategory names, ignoring case and trailing spaces."""
    return _check(spark, source_dir, "profile_subcategory")


def profile_maintenance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct raw maintenance flags, ignoring case and trailing spaces."""
    return _check(spark, source_dir, "profile_maintenance")


def profile_gender_integration(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct combinations of CRM gender, ERP gender and the dimension's gender."""
    return _check(spark, source_dir, "profile_gender_integration")


def check_current_product_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """Short product keys repeated among current products after the category join."""
    return _check(spark, source_dir, "check_current_product_key")


def quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """All 21 checks, one summary row each with the number of rows it reports."""
    return quality.quality_report(quality.Inputs(_silver(spark, source_dir)))


# --- integrity checks ---------------------------------------------------------------

def check_customer_id(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw customer ids registered more than once, and the NULL id whenever present."""
    return integrity.check_customer_id(RawTables(spark, source_dir).customers)


def orphan_sales_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales product numbers matching no current product, with line counts."""
    return integrity.orphan_sales_products(_silver(spark, source_dir), _gold(spark, source_dir))


def orphan_sales_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales customer ids matching no cleaned customer, with line counts."""
    silver = _silver(spark, source_dir)
    return integrity.orphan_sales_customers(silver.raw.sales, silver)


def customers_missing_erp(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned customers without ERP demographics, location, or both."""
    return integrity.customers_missing_erp(_silver(spark, source_dir))


def orphan_erp_demographics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned demographics rows of no cleaned customer."""
    return integrity.orphan_erp_demographics(_silver(spark, source_dir))


def orphan_erp_locations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned location rows of no cleaned customer."""
    return integrity.orphan_erp_locations(_silver(spark, source_dir))


def products_without_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current products whose category id matches no category."""
    return integrity.products_without_category(_silver(spark, source_dir))


def duplicate_erp_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer numbers repeated in cleaned demographics or locations."""
    return integrity.duplicate_erp_keys(_silver(spark, source_dir))


def fact_product_fanout(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product numbers current under several products, and the extra fact rows caused."""
    silver = _silver(spark, source_dir)
    return integrity.fact_product_fanout(silver, gold_plans.GoldTables(silver))


def duplicate_sales_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw sales lines received more than once."""
    return integrity.duplicate_sales_lines(RawTables(spark, source_dir).sales)


def check_impossible_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw yyyymmdd sales dates that name no calendar day."""
    return integrity.check_impossible_dates(RawTables(spark, source_dir).sales)


def gender_source_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers whose CRM and ERP genders are both stated and differ."""
    return integrity.gender_source_conflicts(_silver(spark, source_dir))


def layer_row_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw versus cleaned row counts per source table."""
    return integrity.layer_row_reconciliation(_silver(spark, source_dir))


# --- reports ----------------------------------------------------------------------------

def sales_by_category_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales totals per product category and order year."""
    silver = _silver(spark, source_dir)
    return reports.sales_by_category_year(silver, gold_plans.GoldTables(silver))


def sales_by_country_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales totals per customer country and order year."""
    silver = _silver(spark, source_dir)
    return reports.sales_by_country_year(silver, gold_plans.GoldTables(silver))


def top_products_per_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten best-selling current products of each category."""
    silver = _silver(spark, source_dir)
    return reports.top_products_per_category(silver, gold_plans.GoldTables(silver))


def customer_order_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders, lines, amount and first and last order date per customer."""
    return reports.customer_order_summary(_silver(spark, source_dir))


def sales_with_product_version(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each sales line with the product version valid on its order date."""
    return reports.sales_with_product_version(_silver(spark, source_dir))


def column_null_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Missing and blank values per column of the six raw tables."""
    return reports.column_null_profile(RawTables(spark, source_dir))


def approx_distinct_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate distinct values per column of the six raw tables."""
    return reports.approx_distinct_profile(RawTables(spark, source_dir))


def sales_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly orders, lines, units and amount."""
    return reports.sales_by_month(_silver(spark, source_dir))


def shipping_lead_time_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order-to-shipment days per order month."""
    return reports.shipping_lead_time_by_month(_silver(spark, source_dir))


def product_count_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current catalog size and average cost per category and subcategory."""
    return reports.product_count_by_category(_gold(spark, source_dir))


def approx_sales_quantiles_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate median, p90 and p99 line amount per category."""
    silver = _silver(spark, source_dir)
    return reports.approx_sales_quantiles_by_category(silver, gold_plans.GoldTables(silver))


# --- loads ------------------------------------------------------------------------

LANDED_LINES = "source_csv_lines"


def _landed(spark: SparkSession, source_dir: str) -> DataFrame:
    return spark.read.schema(csv_lines.LINES_DDL).parquet(f"{source_dir.rstrip('/')}/{LANDED_LINES}.parquet")


def load_bronze(spark: SparkSession, source_dir: str) -> DataFrame:
    """Parse all landed CSV files into the bronze tables; one log row per file.

    Raises ``LoadError`` (after writing the log and quarantine) when a file
    has too many rejected lines.
    """
    return loads.load_bronze(spark, _landed(spark, source_dir))


def load_bronze_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Landed data lines that cannot become typed raw rows, with the reason."""
    return csv_lines.rejected_lines(csv_lines.stage_lines(_landed(spark, source_dir)))


def load_silver(spark: SparkSession, source_dir: str) -> DataFrame:
    """Refresh the six silver tables from the raw extracts; one log row per table."""
    return loads.load_silver(spark, RawTables(spark, source_dir))


def publish_gold(spark: SparkSession, source_dir: str) -> DataFrame:
    """Refresh silver from the raw extracts, publish the gold views, count their rows."""
    layers = ensure_layers(spark)
    loads.load_silver(spark, RawTables(spark, source_dir), layers=layers)
    return loads.publish_gold(spark, layers)


def warehouse_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Landed files to bronze, silver, gold and the quality report; row counts per table."""
    return loads.warehouse_refresh(spark, _landed(spark, source_dir))


# --- streaming --------------------------------------------------------------------

def incremental_sales_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream arriving raw sales lines, cleaned, into the cleaned sales table; return it."""
    return streaming.incremental_sales_load(spark, source_dir)


def customer_upsert_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream arriving registrations into the cleaned customer table by id; return it."""
    return streaming.customer_upsert_stream(spark, source_dir)


def continuous_warehouse_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream landed lines into a live warehouse that begins with the given tables; return its sales fact."""
    return streaming.continuous_warehouse_refresh(spark, source_dir)


# --- further reports over the star schema -----------------------------------------

def sales_by_age_band(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales totals per customer age band at the reporting cut-off."""
    silver = _silver(spark, source_dir)
    return reports.sales_by_age_band(silver, gold_plans.GoldTables(silver))


def sales_by_product_line_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales totals per product line and order year."""
    silver = _silver(spark, source_dir)
    return reports.sales_by_product_line_year(silver, gold_plans.GoldTables(silver))


def customers_by_country_gender(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer dimension rows per country and gender."""
    return reports.customers_by_country_gender(_gold(spark, source_dir))


def sales_by_product_version(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales totals per distinct product version over its validity period."""
    return reports.sales_by_product_version(_silver(spark, source_dir))


def repaired_sales_by_product(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of raw sales lines per product number whose amount or price needs repair."""
    return reports.repaired_sales_by_product(RawTables(spark, source_dir).sales)


def customer_cohort_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales per registration-year cohort of cleaned customers and order year."""
    return reports.customer_cohort_sales(_silver(spark, source_dir))


def product_cost_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each product version's cost next to the previous version's cost."""
    return silver_plans.product_cost_history(RawTables(spark, source_dir).products)


# --- customers and products in depth ----------------------------------------------

def customer_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each customer's versions over repeated registrations, with validity dates."""
    return customers.customer_history(RawTables(spark, source_dir).customers)


def customer_rfm_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Recency, frequency and amount of purchases, scored from 1 to 5."""
    return customers.customer_rfm_scores(_silver(spark, source_dir))


def products_bought_together(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pairs of products found in one order, with how much more often than by chance."""
    return products.products_bought_together(RawTables(spark, source_dir).sales)


def gross_margin_by_product(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales, cost and margin per product number, costed as of the order date."""
    return products.gross_margin_by_product(_silver(spark, source_dir))


def cleaning_change_log(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw values that the cleaning changed, with what they became and in how many rows."""
    return change_log.cleaning_change_log(RawTables(spark, source_dir), RunClock.from_session(spark))


def keyed_star_schema(spark: SparkSession, source_dir: str) -> DataFrame:
    """Refresh the stored star schema with lasting integer keys; return its fact."""
    return keyed_star.refresh_keyed_star(_silver(spark, source_dir))
