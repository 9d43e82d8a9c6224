"""Data-quality checks and the quality report.

A *violation* check returns offending rows (empty after a correct load); a
*profile* returns values for a person to review. Checks only read: no table is
reloaded or emptied.

Checks that are a plain row filter on one table are declared by their
predicate. The report evaluates all predicates of a table in one aggregate
(``count_if`` per check), so the large sales table is scanned once for its
five checks instead of five times. Grouped checks are counted from their own
result, which is an aggregate of a small table or of a dimension.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from goldleaf.functions import fold, outside_int_range, padded, prefer_source, repair_price, repair_sales
from goldleaf.operators import distinct_folded, duplicate_keys, sort_report
from goldleaf.plans.gold import GoldTables
from goldleaf.plans.silver import SilverTables

# Plausible range of an integer yyyymmdd date in the raw sales table.
DATE_RANGE = (19000101, 20500101)
# Birth dates before this day are implausible.
OLDEST_BIRTH_DATE = dt.date(1924, 1, 1)

REPORT_DDL = "check_name STRING, layer STRING, table_name STRING, kind STRING, n_rows BIGINT"


class Inputs:
    """Raw, silver and gold DataFrames the checks read, built lazily."""

    def __init__(self, silver: SilverTables):
        self.silver = silver
        self.raw = silver.raw
        self.gold = GoldTables(silver)
        self.as_of = silver.clock.as_of

    def layer(self, layer: str, table: str) -> DataFrame:
        if layer == "bronze":
            return self.raw.table(table)
        if layer == "silver":
            return self.silver.table(table)
        return getattr(self.gold, table)


@dataclass(frozen=True)
class Check:
    """One check: where it reads, and either a row predicate or a builder."""

    name: str
    layer: str
    table: str
    predicate: Callable[[Inputs], Column] | None = None
    columns: Callable[[Inputs], list[Column]] | None = None
    build: Callable[[Inputs], DataFrame] | None = None
    order: tuple[str, ...] = field(default_factory=tuple)

    @property
    def kind(self) -> str:
        return "profile" if self.name.startswith("profile_") else "violation"

    def run(self, inputs: Inputs) -> DataFrame:
        """The check's rows."""
        if self.build is not None:
            result = self.build(inputs)
        else:
            df = inputs.layer(self.layer, self.table)
            result = df.where(self.predicate(inputs))
            if self.columns is not None:
                result = result.select(*self.columns(inputs))
        return sort_report(result, self.order) if self.order else result


def _sales_consistent() -> Column:
    sales, qty, price = F.col("sls_sales"), F.col("sls_quantity"), F.col("sls_price")
    agrees = (sales.cast("bigint") == qty.cast("bigint") * price) & (sales > 0) & (qty > 0) & (price > 0)
    return F.coalesce(agrees, F.lit(False))


def _date_check(column: str) -> Check:
    return Check(
        name={"sls_order_dt": "check_order_date", "sls_ship_dt": "check_ship_date",
              "sls_due_dt": "check_due_date"}[column],
        layer="bronze", table="crm_sales_details",
        predicate=lambda i: outside_int_range(column, *DATE_RANGE),
        columns=lambda i: [F.nullif(F.col(column), F.lit(0)).alias(column)],
    )


def _gender_integration(i: Inputs) -> DataFrame:
    s = i.silver
    c, d, loc = s.customers.alias("c"), s.demographics.alias("d"), s.locations.alias("l")
    joined = (c.join(d, fold("c.cst_key") == fold("d.cid"), "left")
               .join(loc, fold("c.cst_key") == fold("l.cid"), "left"))
    return joined.select(
        F.col("c.cst_gndr").alias("cst_gndr"),
        F.col("d.gen").alias("gen"),
        prefer_source("c.cst_gndr", "d.gen").alias("new_gen"),
    ).distinct()


def _current_product_keys(i: Inputs) -> DataFrame:
    dim = i.gold.dim_product
    return duplicate_keys(dim, fold("product_key"), "prd_key", report=F.col("product_key"))


# All checks, in report order.
CHECKS: tuple[Check, ...] = (
    Check("check_first_name_spaces", "silver", "crm_cust_info",
          predicate=lambda i: padded("cst_firstname"), columns=lambda i: [F.col("cst_firstname")]),
    Check("check_last_name_spaces", "silver", "crm_cust_info",
          predicate=lambda i: padded("cst_lastname"), columns=lambda i: [F.col("cst_lastname")]),
    Check("check_product_id", "bronze", "crm_prd_info",
          build=lambda i: duplicate_keys(i.raw.table("crm_prd_info"), F.col("prd_id"), "prd_id",
                                         include_null=True)),
    Check("check_product_name_spaces", "bronze", "crm_prd_info",
          predicate=lambda i: padded("prd_nm"), columns=lambda i: [F.col("prd_nm")]),
    Check("check_product_cost", "bronze", "crm_prd_info",
          predicate=lambda i: (F.col("prd_cost") < 0) | F.col("prd_cost").isNull(),
          columns=lambda i: [F.col("prd_cost")]),
    Check("profile_product_line", "bronze", "crm_prd_info",
          build=lambda i: distinct_folded(i.raw.table("crm_prd_info"), "prd_line")),
    Check("check_product_date_order", "bronze", "crm_prd_info",
          predicate=lambda i: F.col("prd_end_dt") < F.col("prd_start_dt")),
    _date_check("sls_order_dt"),
    _date_check("sls_ship_dt"),
    _date_check("sls_due_dt"),
    Check("check_sales_date_order", "bronze", "crm_sales_details",
          predicate=lambda i: F.col("sls_order_dt") > F.col("sls_due_dt")),
    Check("check_sales_consistency", "bronze", "crm_sales_details",
          predicate=lambda i: ~_sales_consistent(),
          columns=lambda i: [F.col("sls_quantity"), repair_sales().alias("sls_sales"),
                             repair_price().alias("sls_price")],
          order=("sls_quantity",)),
    Check("check_birth_date", "silver", "erp_cust_az12",
          build=lambda i: i.silver.demographics
          .where((F.col("bdate") < F.lit(OLDEST_BIRTH_DATE)) | (F.col("bdate") > F.lit(i.as_of)))
          .select("bdate").distinct()),
    Check("profile_gender", "silver", "erp_cust_az12",
          build=lambda i: i.silver.demographics.select("gen").distinct()),
    Check("profile_country", "bronze", "erp_loc_a101",
          build=lambda i: distinct_folded(i.raw.table("erp_loc_a101"), "cntry"), order=("cntry",)),
    Check("check_category_spaces", "bronze", "erp_px_cat_g1v2",
          predicate=lambda i: padded("cat") | padded("subcat") | padded("maintenance")),
    Check("profile_category", "bronze", "erp_px_cat_g1v2",
          build=lambda i: distinct_folded(i.raw.table("erp_px_cat_g1v2"), "cat")),
    Check("profile_subcategory", "bronze", "erp_px_cat_g1v2",
          build=lambda i: distinct_folded(i.raw.table("erp_px_cat_g1v2"), "subcat")),
    Check("profile_maintenance", "bronze", "erp_px_cat_g1v2",
          build=lambda i: distinct_folded(i.raw.table("erp_px_cat_g1v2"), "maintenance")),
    Check("profile_gender_integration", "gold", "dim_customers",
          build=_gender_integration, order=("cst_gndr", "gen")),
    Check("check_current_product_key", "gold", "dim_product", build=_current_product_keys),
)

CHECKS_BY_NAME = {c.name: c for c in CHECKS}


def run_check(name: str, inputs: Inputs) -> DataFrame:
    """Rows reported by one check."""
    return CHECKS_BY_NAME[name].run(inputs)


def quality_report(inputs: Inputs) -> DataFrame:
    """One row per check: check_name, layer, table_name, kind, n_rows.

    Row-filter checks on the same table share one scan; grouped checks are
    counted from their aggregated result. Everything is one Spark job.
    """
    spark = inputs.raw.table("erp_px_cat_g1v2").sparkSession
    parts: list[DataFrame] = []
    by_table: dict[tuple[str, str], list[Check]] = {}
    for check in CHECKS:
        if check.predicate is not None:
            by_table.setdefault((check.layer, check.table), []).append(check)
        else:
            counted = check.run(inputs).agg(F.count(F.lit(1)).alias("n_rows"))
            parts.append(counted.select(F.lit(check.name).alias("check_name"), "n_rows"))
    for (layer, table), checks in by_table.items():
        df = inputs.layer(layer, table)
        wide = df.agg(*[F.count_if(c.predicate(inputs)).alias(c.name) for c in checks])
        stacked = F.inline(F.array(*[F.struct(F.lit(c.name).alias("check_name"), F.col(c.name).alias("n_rows"))
                                     for c in checks]))
        parts.append(wide.select(stacked))
    counts = parts[0]
    for part in parts[1:]:
        counts = counts.unionByName(part)
    meta = spark.createDataFrame([(c.name, c.layer, c.table, c.kind, i) for i, c in enumerate(CHECKS)],
                                 "check_name STRING, layer STRING, table_name STRING, kind STRING, pos INT")
    return (meta.join(counts, "check_name", "left")
            .orderBy("pos").select("check_name", "layer", "table_name", "kind",
                                   F.col("n_rows").cast("bigint").alias("n_rows")))
