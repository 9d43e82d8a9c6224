"""Cleaned (silver) tables: one pure, lazy transform per raw table.

Each function takes the raw DataFrame and returns the cleaned one with the
silver schema, ``dwh_create_date`` last. Only the customer and product
transforms shuffle (one window each); the others are map-only projections.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from goldleaf.functions import (
    decode_crm_gender,
    decode_erp_gender,
    decode_marital_status,
    decode_product_line,
    derive_category_id,
    derive_product_key,
    fill_default,
    fold,
    int_to_date,
    normalize_country,
    null_after,
    remove_separator,
    repair_price,
    repair_sales,
    strip_prefix,
    timestamp_to_date,
    trim_spaces,
)
from goldleaf.operators import latest_per_key, with_neighbours
from goldleaf.sources.catalog import audit_stamp
from goldleaf.sources.raw import CatalogTables, TableSet
from goldleaf.settings import RunClock

CUSTOMER_TIE_BREAK = ("cst_key", "cst_firstname", "cst_lastname", "cst_marital_status", "cst_gndr")
PRODUCT_TIE_BREAK = ("prd_id", "prd_key", "prd_nm", "prd_cost", "prd_line", "prd_end_dt")
NEXT_START = "__next_start"


def _clock(clock: RunClock | None) -> RunClock:
    return clock or RunClock()


def latest_registration(raw: DataFrame) -> DataFrame:
    """Newest raw registration per ``cst_id`` (NULL ids form one group).

    Newest is the latest ``cst_create_date`` with NULL dates last; ties go to
    the smallest raw key, names and codes, NULLs first.
    """
    order = [F.col("cst_create_date").desc_nulls_last()] + [F.col(c).asc_nulls_first() for c in CUSTOMER_TIE_BREAK]
    return latest_per_key(raw, ["cst_id"], order)


def clean_customers(winners: DataFrame, loaded_at: dt.datetime, keep: Sequence[str] = ()) -> DataFrame:
    """Trim names and decode codes of already de-duplicated registrations; columns in ``keep`` stay as they are."""
    cleaned = winners.select(
        *keep,
        "cst_id",
        "cst_key",
        trim_spaces("cst_firstname").alias("cst_firstname"),
        trim_spaces("cst_lastname").alias("cst_lastname"),
        decode_marital_status("cst_marital_status").alias("cst_marital_status"),
        decode_crm_gender("cst_gndr").alias("cst_gndr"),
        "cst_create_date",
    )
    return audit_stamp(cleaned, loaded_at)


def silver_customers(raw: DataFrame, clock: RunClock | None = None) -> DataFrame:
    """One row per customer id: the newest registration, trimmed and decoded."""
    return clean_customers(latest_registration(raw), _clock(clock).loaded_at)


def _product_history(raw: DataFrame) -> DataFrame:
    """The raw versions with the start of the next one and the cost of the previous one of the same raw key."""
    costed = raw.withColumn("__cost", fill_default("prd_cost", 0))
    return with_neighbours(costed, fold("prd_key"), "prd_start_dt", PRODUCT_TIE_BREAK, "__cost",
                           NEXT_START, "__previous_cost")


def silver_products(raw: DataFrame, clock: RunClock | None = None) -> DataFrame:
    """Split the key, fill cost, decode the line and rebuild validity dates.

    A version ends where the next version of the same raw, unsplit key
    (folded) starts; the source's own end date is discarded. The history is
    computed from the raw columns before the key is shortened, so versions of
    different products that share a short key never merge. Every row is kept.
    The next start is found without gathering one key's versions in a single
    task (see ``with_neighbours``).
    """
    return audit_stamp(clean_products(_product_history(raw)), _clock(clock).loaded_at)


def clean_products(history: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """The product rules for versions that know the start of the next one; columns in ``keep`` stay as they are."""
    return history.select(
        *keep,
        "prd_id",
        derive_category_id("prd_key").alias("cat_id"),
        derive_product_key("prd_key").alias("prd_key"),
        "prd_nm",
        fill_default("prd_cost", 0).alias("prd_cost"),
        decode_product_line("prd_line").alias("prd_line"),
        timestamp_to_date("prd_start_dt").alias("prd_start_dt"),
        timestamp_to_date(NEXT_START).alias("prd_end_dt"),
    )


def silver_sales(raw: DataFrame, clock: RunClock | None = None) -> DataFrame:
    """Parse integer dates and repair amounts and prices from raw values. Map-only."""
    return audit_stamp(clean_sales(raw), _clock(clock).loaded_at)


def clean_sales(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """The sales rules without the load stamp (shared by batch and streaming loads); columns in ``keep`` stay as they are."""
    return raw.select(
        *keep,
        "sls_ord_num",
        "sls_prd_key",
        "sls_cust_id",
        int_to_date("sls_order_dt").alias("sls_order_dt"),
        int_to_date("sls_ship_dt").alias("sls_ship_dt"),
        int_to_date("sls_due_dt").alias("sls_due_dt"),
        repair_sales().alias("sls_sales"),
        "sls_quantity",
        repair_price().alias("sls_price"),
    )


def silver_demographics(raw: DataFrame, clock: RunClock | None = None) -> DataFrame:
    """Strip the ``NAS`` prefix, drop birth dates after the cut-off, standardise gender."""
    clock = _clock(clock)
    return audit_stamp(clean_demographics(raw, clock.as_of), clock.loaded_at)


def clean_demographics(raw: DataFrame, as_of: dt.date, keep: Sequence[str] = ()) -> DataFrame:
    """The demographics rules without the load stamp; columns in ``keep`` stay as they are."""
    return raw.select(
        *keep,
        strip_prefix("cid", "NAS").alias("cid"),
        null_after("bdate", as_of).alias("bdate"),
        decode_erp_gender("gen").alias("gen"),
    )


def silver_locations(raw: DataFrame, clock: RunClock | None = None) -> DataFrame:
    """Remove hyphens from customer numbers and standardise countries."""
    return audit_stamp(clean_locations(raw), _clock(clock).loaded_at)


def clean_locations(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """The location rules without the load stamp; columns in ``keep`` stay as they are."""
    return raw.select(
        *keep,
        remove_separator("cid", "-").alias("cid"),
        normalize_country("cntry").alias("cntry"),
    )


def silver_categories(raw: DataFrame, clock: RunClock | None = None) -> DataFrame:
    """The category lookup, unchanged, with the load stamp."""
    return audit_stamp(raw.select("id", "cat", "subcat", "maintenance"), _clock(clock).loaded_at)


# Silver build per source table, in load order.
SILVER_BUILDS = {
    "crm_cust_info": silver_customers,
    "crm_prd_info": silver_products,
    "crm_sales_details": silver_sales,
    "erp_cust_az12": silver_demographics,
    "erp_loc_a101": silver_locations,
    "erp_px_cat_g1v2": silver_categories,
}


class SilverTables(TableSet):
    """Lazy silver DataFrames built from a raw table set with one clock."""

    def __init__(self, raw: TableSet, clock: RunClock | None = None):
        self.raw = raw
        self.clock = _clock(clock)
        self._cache: dict[str, DataFrame] = {}

    def table(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = SILVER_BUILDS[name](self.raw.table(name), self.clock)
        return self._cache[name]


class StoredSilver(CatalogTables):
    """Silver tables already written to the catalog, with the raw set they came from."""

    def __init__(self, spark, database: str, raw: TableSet, clock: RunClock | None = None):
        super().__init__(spark, database)
        self.raw = raw
        self.clock = _clock(clock)


def product_cost_history(raw: DataFrame) -> DataFrame:
    """Each product version with its cost and the cost of the version before it.

    Versions form one history per raw, unsplit key (folded), ordered as in
    ``silver_products``; the first version has no previous cost. Missing costs
    count as 0, as in the cleaned table.
    """
    start = F.col("prd_start_dt")
    costed = _product_history(raw)
    return costed.select(
        F.col("prd_id").alias("product_id"),
        derive_category_id("prd_key").alias("category_id"),
        derive_product_key("prd_key").alias("product_key"),
        timestamp_to_date(start).alias("start_date"),
        timestamp_to_date(NEXT_START).alias("end_date"),
        F.col("__cost").alias("cost"),
        F.col("__previous_cost").alias("previous_cost"),
        (F.col("__cost") - F.col("__previous_cost")).alias("cost_change"),
    )
