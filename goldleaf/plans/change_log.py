"""What the cleaning changed: each raw value, what it became, and in how many rows."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from goldleaf.plans import silver
from goldleaf.settings import RunClock
from goldleaf.sources.raw import TableSet

COMPARED = {
    "crm_cust_info": ("cst_firstname", "cst_lastname", "cst_marital_status", "cst_gndr"),
    "crm_prd_info": ("prd_cost", "prd_line"),
    "crm_sales_details": ("sls_order_dt", "sls_ship_dt", "sls_due_dt", "sls_sales", "sls_price"),
    "erp_cust_az12": ("cid", "bdate", "gen"),
    "erp_loc_a101": ("cid", "cntry"),
}
RAW = "raw__"


def _as_text(column: str, kind: str) -> Column:
    """Sales dates are numbers in the source, so they are shown as such on both sides."""
    if kind == "date" and column.startswith("sls_"):
        return F.date_format(column, "yyyyMMdd")
    return F.col(column).cast("string")


def cleaning_change_log(raw: TableSet, clock: RunClock | None = None) -> DataFrame:
    """One row per table, column, raw and cleaned value that differ, with the number of rows.

    Each cleaned row carries its raw values along, so both sides are compared in one pass over a table, without a join.
    Registrations that the cleaning drops don't count.
    """
    clock = clock or RunClock()
    cleaners = {
        "crm_cust_info": lambda df, keep: silver.clean_customers(silver.latest_registration(df), clock.loaded_at, keep),
        "crm_prd_info": lambda df, keep: silver.clean_products(
            df.withColumn(silver.NEXT_START, F.lit(None).cast("timestamp_ntz")), keep),
        "crm_sales_details": silver.clean_sales,
        "erp_cust_az12": lambda df, keep: silver.clean_demographics(df, clock.as_of, keep),
        "erp_loc_a101": silver.clean_locations,
    }
    logs = []
    for table, columns in COMPARED.items():
        # Texts of both sides; a raw value keeps its own type until then.
        source = raw.table(table)
        cleaned = cleaners[table](source.withColumns({RAW + c: F.col(c).cast("string") for c in columns}), [RAW + c for c in columns])
        kinds = dict(cleaned.dtypes)
        pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(RAW + c).alias("raw_value"),
                                   _as_text(c, kinds[c]).alias("clean_value")) for c in columns])
        changed = cleaned.select(F.inline(pairs)).where("not raw_value <=> clean_value")
        logs.append(changed.groupBy("column_name", "raw_value", "clean_value").agg(F.count(F.lit(1)).alias("n_rows"))
                    .select(F.lit(table).alias("table_name"), "column_name", "raw_value", "clean_value", "n_rows"))
    return reduce(DataFrame.unionAll, logs)
