"""Products against each other and against their cost: market baskets and margins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from goldleaf.functions import fold
from goldleaf.plans.silver import SilverTables


def order_baskets(raw_sales: DataFrame) -> DataFrame:
    """Each set of products that was ordered together (sorted, spelled alike) and the number of such orders.

    Most orders of a large shop repeat some others, so equal baskets are counted before anything is done with them.
    """
    lines = raw_sales.where("sls_ord_num is not null and sls_prd_key is not null")
    baskets = lines.groupBy("sls_ord_num").agg(F.array_sort(F.collect_set(fold("sls_prd_key"))).alias("basket"))
    return baskets.groupBy("basket").agg(F.count(F.lit(1)).alias("orders"))


def products_bought_together(raw_sales: DataFrame) -> DataFrame:
    """Every pair of products that some order has, with how often, and how much more often than by chance (``lift``).

    Pairs are made within each basket, so no products are compared that were never ordered together.
    """
    baskets = order_baskets(raw_sales)
    firsts = baskets.select("basket", "orders", F.posexplode("basket").alias("at", "product_a"))
    pairs = firsts.select("orders", "product_a", F.explode(F.expr("slice(basket, at + 2, size(basket))")).alias("product_b"))
    pairs = pairs.groupBy("product_a", "product_b").agg(F.sum("orders").alias("orders_both"))
    single = baskets.select("orders", F.explode("basket").alias("product")).groupBy("product").agg(F.sum("orders").alias("n"))
    total = baskets.agg(F.sum("orders").cast("double")).scalar()
    found = (pairs.join(single.toDF("product_a", "orders_a"), "product_a").join(single.toDF("product_b", "orders_b"), "product_b"))
    lift = F.col("orders_both") * total / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return found.select("product_a", "product_b", "orders_both", "orders_a", "orders_b", lift.alias("lift"))


def gross_margin_by_product(silver: SilverTables) -> DataFrame:
    """Sales, cost and margin per product number, each line costed as of its order date.

    A line has a cost if all versions valid on that date agree on it. Each product's distinct periods and costs are
    gathered in one row and hashed, so the lines stream past them and are neither sorted nor multiplied. They are summed
    up per product number as written first, which lets adaptive execution split the lines of a hot product.
    """
    periods = silver.products.where("prd_key is not null").groupBy(fold("prd_key").alias("v_key")).agg(
        F.collect_set(F.struct("prd_start_dt", "prd_end_dt", "prd_cost")).alias("periods"))
    lines = silver.sales.select("sls_prd_key", "sls_order_dt", "sls_quantity", "sls_sales")
    date = F.col("sls_order_dt")
    valid = F.filter("periods", lambda p: (p.prd_start_dt <= date) & (p.prd_end_dt.isNull() | (date < p.prd_end_dt)))
    costed = lines.join(periods.hint("shuffle_hash"), fold("sls_prd_key") == F.col("v_key"), "left").select(
        "sls_prd_key", "sls_sales", F.col("sls_quantity").cast("bigint").alias("quantity"), valid["prd_cost"].alias("costs"))
    costed = costed.withColumn("cost", F.when(F.array_min("costs") == F.array_max("costs"), F.array_min("costs")))
    known = F.col("cost").isNotNull() & F.col("quantity").isNotNull() & F.col("sls_sales").isNotNull()
    written = costed.groupBy("sls_prd_key").agg(
        F.count(F.lit(1)).alias("lines"), F.count_if(known).alias("costed_lines"),
        F.sum(F.when(known, F.col("sls_sales"))).alias("sales_amount"),
        F.sum(F.when(known, F.col("quantity") * F.col("cost"))).alias("cost_amount"))
    sums = [F.sum(c).alias(c) for c in ("lines", "costed_lines", "sales_amount", "cost_amount")]
    return written.groupBy(fold("sls_prd_key").alias("product_number")).agg(*sums).withColumn(
        "margin", F.col("sales_amount") - F.col("cost_amount"))
