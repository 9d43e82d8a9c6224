"""Column expressions: text folding, code maps, key cleaning, dates and repairs.

Every function here returns a ``Column`` built from ``pyspark.sql.functions``,
so it stays inside whole-stage code generation.
"""

from goldleaf.functions.text import blank, fold, norm, padded, trim_spaces
from goldleaf.functions.codes import (
    decode_crm_gender,
    decode_erp_gender,
    decode_marital_status,
    decode_product_line,
    map_codes,
    normalize_country,
    prefer_source,
)
from goldleaf.functions.keys import (
    derive_category_id,
    derive_product_key,
    remove_separator,
    strip_prefix,
)
from goldleaf.functions.dates import (
    impossible_yyyymmdd,
    int_to_date,
    null_after,
    outside_int_range,
    timestamp_to_date,
)
from goldleaf.functions.repairs import fill_default, repair_price, repair_sales

__all__ = [
    "blank",
    "decode_crm_gender",
    "decode_erp_gender",
    "decode_marital_status",
    "decode_product_line",
    "derive_category_id",
    "derive_product_key",
    "fill_default",
    "fold",
    "impossible_yyyymmdd",
    "int_to_date",
    "map_codes",
    "norm",
    "normalize_country",
    "null_after",
    "outside_int_range",
    "padded",
    "prefer_source",
    "remove_separator",
    "repair_price",
    "repair_sales",
    "strip_prefix",
    "timestamp_to_date",
    "trim_spaces",
]
