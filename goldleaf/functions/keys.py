"""Key cleaning: split composite keys and normalise customer numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from goldleaf.functions.text import ColumnOrName, _col

CATEGORY_PREFIX_LENGTH = 5
PRODUCT_NUMBER_START = 7


def derive_category_id(c: ColumnOrName = "prd_key") -> Column:
    """First five characters of a raw product key with ``-`` changed to ``_``."""
    return F.replace(F.substring(_col(c), 1, CATEGORY_PREFIX_LENGTH), F.lit("-"), F.lit("_"))


def derive_product_key(c: ColumnOrName = "prd_key") -> Column:
    """The raw product key from its seventh character on; ``''`` when shorter."""
    return F.substring(_col(c), PRODUCT_NUMBER_START, 1 << 30)


def strip_prefix(c: ColumnOrName, prefix: str) -> Column:
    """Remove one leading ``prefix``, matched in any letter case."""
    c = _col(c)
    return F.when(F.upper(F.substring(c, 1, len(prefix))) == prefix.upper(), F.substring(c, len(prefix) + 1, 1 << 30)).otherwise(c)


def remove_separator(c: ColumnOrName, separator: str = "-") -> Column:
    """Remove every occurrence of ``separator``."""
    return F.replace(_col(c), F.lit(separator), F.lit(""))
