"""Code maps: decode source codes into readable labels.

``map_codes`` is the one operator; the named functions are its settings for
the customer, product and ERP columns. Codes are read through ``norm`` (trim,
upper case), so `` m``, ``M`` and ``m `` decode alike.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from goldleaf.functions.text import ColumnOrName, _col, norm

# The labels below are the values the warehouse publishes; they must be
# spelled exactly so (including the lower-case "o" of "other Sales").
MARITAL_STATUS = {"S": "Single", "M": "Married"}
CRM_GENDER = {"F": "Female", "M": "Male"}
PRODUCT_LINE = {"M": "Mountain", "R": "Road", "S": "other Sales", "T": "Touring"}
ERP_GENDER = {("F", "FEMALE"): "Female", ("M", "MALE"): "Male"}
COUNTRY = {("DE",): "Germany", ("US", "USA"): "United States"}
UNKNOWN = "n/a"


def map_codes(
    c: ColumnOrName,
    mapping: Mapping[str | Sequence[str], str],
    default: Column | str | None = None,
) -> Column:
    """Decode ``c`` by ``mapping``; keys may be one code or a tuple of codes.

    Unmatched values, NULL included, give ``default`` (NULL when omitted).
    """
    key = norm(c)
    expr = None
    for codes, label in mapping.items():
        codes = (codes,) if isinstance(codes, str) else tuple(codes)
        cond = key == F.lit(codes[0]) if len(codes) == 1 else key.isin(*codes)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    if default is None:
        return expr
    return expr.otherwise(default if isinstance(default, Column) else F.lit(default))


def decode_marital_status(c: ColumnOrName = "cst_marital_status") -> Column:
    """``S`` Single, ``M`` Married, anything else NULL."""
    return map_codes(c, MARITAL_STATUS)


def decode_crm_gender(c: ColumnOrName = "cst_gndr") -> Column:
    """``F`` Female, ``M`` Male, anything else NULL (spelled-out words too)."""
    return map_codes(c, CRM_GENDER)


def decode_product_line(c: ColumnOrName = "prd_line") -> Column:
    """Four product-line codes to labels, anything else ``n/a``."""
    return map_codes(c, PRODUCT_LINE, UNKNOWN)


def decode_erp_gender(c: ColumnOrName = "gen") -> Column:
    """``F``/``FEMALE`` Female, ``M``/``MALE`` Male, anything else ``n/a``."""
    return map_codes(c, ERP_GENDER, UNKNOWN)


def normalize_country(c: ColumnOrName = "cntry") -> Column:
    """Country codes to names; blank or NULL ``n/a``; others trimmed as written."""
    c = _col(c)
    fallback = F.coalesce(F.nullif(F.trim(c), F.lit("")), F.lit(UNKNOWN))
    return map_codes(c, COUNTRY, fallback)


def prefer_source(primary: ColumnOrName, secondary: ColumnOrName, missing: str = UNKNOWN) -> Column:
    """The primary value unless it is NULL or ``missing``, else the secondary, else ``missing``."""
    return F.coalesce(F.nullif(_col(primary), F.lit(missing)), _col(secondary), F.lit(missing))
