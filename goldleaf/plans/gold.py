"""The gold star schema: customer and product dimensions and the sales fact.

Each definition is one Spark SQL ``SELECT`` with placeholders for its inputs.
The same text serves two uses:

* lazily, over any DataFrames, through ``spark.sql(text, name=df)``; reports
  and checks build on these plans and Catalyst prunes what they do not use;
* published, as a permanent view over the stored silver tables
  (``publish_gold_views``), recomputed on every read.

Keys compare ignoring letter case and trailing spaces: ``upper(rtrim(x))`` is
the SQL spelling of ``goldleaf.functions.fold``. All joins are left outer
equi-joins: unmatched rows survive, NULL keys never match and a repeated key on
the right multiplies rows, which the integrity checks report. The fact hashes its
dimensions, part by part, and lets the sales lines stream past: they are never
sorted, so a hot product's lines take no memory. Adaptive execution splits the
partition of such a product. Customers stream past their hashed demographics and
locations in the same way, instead of all three being sorted in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from goldleaf.plans.silver import SilverTables
from goldleaf.schemas import SOURCE_TABLES
from goldleaf.settings import Layers
from goldleaf.sources.catalog import publish_view, table_scan

DIM_CUSTOMERS_SQL = """
SELECT /*+ SHUFFLE_HASH(d, l) */
    c.cst_id                                            AS customer_id,
    c.cst_key                                           AS customer_number,
    c.cst_firstname                                     AS first_name,
    c.cst_lastname                                      AS last_name,
    l.cntry                                             AS country,
    c.cst_marital_status                                AS marital_status,
    coalesce(nullif(c.cst_gndr, 'n/a'), d.gen, 'n/a')   AS gender,
    d.bdate                                             AS birthdate,
    c.cst_create_date                                   AS create_date
FROM {customers} c
LEFT JOIN {demographics} d ON upper(rtrim(c.cst_key)) = upper(rtrim(d.cid))
LEFT JOIN {locations} l    ON upper(rtrim(c.cst_key)) = upper(rtrim(l.cid))
"""

DIM_PRODUCT_SQL = """
SELECT
    p.prd_id        AS product_id,
    p.prd_key       AS product_key,
    p.prd_nm        AS product_name,
    p.cat_id        AS category_id,
    k.cat           AS category,
    k.subcat        AS subcategory,
    k.maintenance   AS maintenance,
    p.prd_cost      AS cost,
    p.prd_line      AS product_line,
    p.prd_start_dt  AS start_date
FROM {products} p
LEFT JOIN {categories} k ON upper(rtrim(p.cat_id)) = upper(rtrim(k.id))
WHERE p.prd_end_dt IS NULL
"""

FACT_SALES_SQL = """
SELECT /*+ SHUFFLE_HASH(p, c) */
    s.sls_ord_num       AS order_number,
    s.sls_prd_key       AS product_key,
    p.product_name      AS product_name,
    c.customer_number   AS customer_number,
    s.sls_order_dt      AS order_date,
    s.sls_ship_dt       AS shipping_date,
    s.sls_due_dt        AS due_date,
    s.sls_sales         AS sales_amount,
    s.sls_quantity      AS quantity,
    s.sls_price         AS price
FROM {sales} s
LEFT JOIN {dim_product} p   ON upper(rtrim(s.sls_prd_key)) = upper(rtrim(p.product_key))
LEFT JOIN {dim_customers} c ON s.sls_cust_id = c.customer_id
"""

GOLD_VIEWS = ("dim_customers", "dim_product", "fact_sales")


def _sql(text: str, **inputs: DataFrame) -> DataFrame:
    spark = next(iter(inputs.values())).sparkSession
    return spark.sql(text, **inputs)


def dim_customers(customers: DataFrame, demographics: DataFrame, locations: DataFrame) -> DataFrame:
    """Customer dimension from cleaned customers, demographics and locations."""
    return _sql(DIM_CUSTOMERS_SQL, customers=customers, demographics=demographics, locations=locations)


def dim_product(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Product dimension: current versions with their category."""
    return _sql(DIM_PRODUCT_SQL, products=products, categories=categories)


def fact_sales(sales: DataFrame, dim_product_df: DataFrame, dim_customers_df: DataFrame) -> DataFrame:
    """Sales fact: every cleaned line with its current product name and customer number."""
    return _sql(FACT_SALES_SQL, sales=sales, dim_product=dim_product_df,
                dim_customers=dim_customers_df)


class GoldTables:
    """Lazy gold DataFrames over a set of silver tables."""

    def __init__(self, silver: SilverTables):
        self.silver = silver

    @property
    def dim_customers(self) -> DataFrame:
        s = self.silver
        return dim_customers(s.customers, s.demographics, s.locations)

    @property
    def dim_product(self) -> DataFrame:
        return dim_product(self.silver.products, self.silver.categories)

    @property
    def fact_sales(self) -> DataFrame:
        """The fact over lazily built dimensions."""
        return fact_sales(self.silver.sales, self.dim_product, self.dim_customers)


def publish_gold_views(spark: SparkSession, layers: Layers | None = None) -> list[str]:
    """Create or replace the three permanent gold views over the silver tables.

    The fact view reads the two dimension views. Returns the view names.
    """
    layers = layers or Layers.from_session(spark)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {layers.gold}")
    silver, gold = layers.silver, layers.gold
    dims = {
        "dim_customers": DIM_CUSTOMERS_SQL.format(
            customers=f"{silver}.crm_cust_info", demographics=f"{silver}.erp_cust_az12",
            locations=f"{silver}.erp_loc_a101"),
        "dim_product": DIM_PRODUCT_SQL.format(
            products=f"{silver}.crm_prd_info", categories=f"{silver}.erp_px_cat_g1v2"),
    }
    names = []
    for view, text in dims.items():
        publish_view(spark, f"{gold}.{view}", text)
        names.append(f"{gold}.{view}")
    fact = FACT_SALES_SQL.format(
        sales=f"{silver}.crm_sales_details",
        dim_product=f"{gold}.dim_product", dim_customers=f"{gold}.dim_customers")
    publish_view(spark, f"{gold}.fact_sales", fact)
    names.append(f"{gold}.fact_sales")
    return names


def read_gold(spark: SparkSession, view: str, layers: Layers | None = None) -> DataFrame:
    """A published view over the newest silver tables, also those that other sessions have refreshed."""
    layers = layers or Layers.from_session(spark)
    for table in SOURCE_TABLES:
        if spark.catalog.tableExists(f"{layers.silver}.{table}"):
            spark.catalog.refreshTable(f"{layers.silver}.{table}")
    return table_scan(spark, f"{layers.gold}.{view}")
