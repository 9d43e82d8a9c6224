"""Small hand-made extracts with known cleaned results.

All rows below are made up for the tests: they exercise repeated ids, NULL
ids and dates, ties, padded and lower-case codes, impossible dates, and keys
that match across systems only when case and trailing spaces are ignored.
"""

from __future__ import annotations

import datetime as dt

from goldleaf.schemas import BRONZE_DDL

D = dt.date
T = dt.datetime

CUSTOMERS = [
    (1, "K001", "Ana", "Ruiz", "S", None, D(2024, 1, 1)),
    (1, "K001", " Ana", "Ruiz ", "m", " f", D(2024, 3, 1)),
    (1, "K001", None, None, None, None, None),
    (2, "K002", "Bo", " Lee", "X", None, D(2024, 2, 1)),
    (3, "K003", "Cy", "Diaz", "S", "M", D(2024, 2, 2)),
    (3, "K003", "Zed", "Diaz", "S", "M", D(2024, 2, 2)),
    (4, "K004", "Di", "Oka", None, "Female", None),
    (None, "K900", None, None, None, None, D(2024, 1, 1)),
    (None, "K901", None, None, None, None, D(2024, 1, 2)),
]

PRODUCTS = [
    (10, "BI-RB-R100", "Racer", 500, "R ", T(2022, 1, 1), T(2021, 6, 1)),
    (11, "BI-RB-R100", "Racer2", None, "r", T(2023, 1, 1, 9, 30), T(2023, 12, 31)),
    (12, "AC-HE-H200", " Helmet", -5, "S", T(2023, 1, 1), None),
    (13, "CL-XX-H200", "Cap ", 7, "T", T(2023, 2, 1), None),
    (14, "BI-MB-M300", "Trail", 300, "M", None, None),
    (14, "BI-MB-M300", "Trail2", 320, None, T(2023, 5, 1), None),
    (None, "ZZ", "Stub", 0, "Q", T(2023, 1, 1), None),
]

SALES = [
    ("SO01", "R100", 1, 20220601, 20220605, 20220610, 100, 2, 50),
    ("SO02", "M300", 2, 0, None, None, None, 2, 50),
    ("SO03", "M300", 3, 2024011, 20240229, None, 90, 2, 50),
    ("SO04", "M300", 3, 20240120, None, 20240110, 100, 2, -50),
    ("SO05", "M300", 4, 18991231, 0, 20500102, 90, 2, -50),
    ("SO06", "H200", 1, None, None, None, 7, 2, None),
    ("SO07", "NONE", 99, 19000101, None, 20500101, 100, 2, 0),
    ("SO08", "M300", None, None, None, None, 100, 0, None),
    ("SO09", "M300", 1, None, None, None, -7, 2, None),
    ("SO10", "M300", 1, None, None, None, 100, None, 50),
]

DEMOGRAPHICS = [
    ("NASK001", D(1980, 5, 5), "M"),
    ("nasK002", D(2025, 1, 2), " female"),
    ("K003", D(1920, 1, 1), "  "),
    ("K777", D(2025, 1, 1), None),
]

LOCATIONS = [
    ("K-001", "DE"),
    ("K-0-02", " usa"),
    ("k-003 ", "  "),
    ("K-777", None),
    ("K-778", " France "),
    ("K-779", "US"),
]

CATEGORIES = [
    ("BI_RB", "Bikes", "Road", "Yes"),
    ("BI_MB", "bikes", "Mountain ", "Yes"),
    ("AC_HE", " Gear", "Helmets", "No"),
]

TABLES = {
    "crm_cust_info": CUSTOMERS,
    "crm_prd_info": PRODUCTS,
    "crm_sales_details": SALES,
    "erp_cust_az12": DEMOGRAPHICS,
    "erp_loc_a101": LOCATIONS,
    "erp_px_cat_g1v2": CATEGORIES,
}


def write_extracts(spark, folder: str, tables: dict | None = None) -> str:
    """Write the tables as Parquet datasets named like the raw extracts."""
    for name, rows in (tables or TABLES).items():
        spark.createDataFrame(rows, BRONZE_DDL[name]).coalesce(1).write.mode("overwrite").parquet(
            f"{folder}/{name}.parquet")
    return folder
