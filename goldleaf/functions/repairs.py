"""Repairs of sales amounts, prices and missing costs.

Both sales repairs read the *raw* columns. Feeding one repair's output into
the other would change results, so callers compute them in one ``select``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from goldleaf.functions.text import ColumnOrName, _col


def fill_default(c: ColumnOrName, value) -> Column:
    """NULL becomes ``value``; everything else, negatives included, stays."""
    return F.coalesce(_col(c), F.lit(value))


def repair_sales(sales: ColumnOrName = "sls_sales", qty: ColumnOrName = "sls_quantity",
                 price: ColumnOrName = "sls_price") -> Column:
    """Quantity times absolute price when raw sales is NULL, not positive or inconsistent.

    An amount beyond the INT range becomes NULL, so that one wrong line doesn't stop a load.
    """
    sales, qty, price = _col(sales), _col(qty), _col(price)
    expected = qty.cast("long") * F.abs(price.cast("long"))
    return F.when(sales.isNull() | (sales <= 0) | (sales != expected), expected.try_cast("int")).otherwise(sales)


def repair_price(sales: ColumnOrName = "sls_sales", qty: ColumnOrName = "sls_quantity",
                 price: ColumnOrName = "sls_price") -> Column:
    """Raw sales divided by quantity, truncated toward zero, when raw price is NULL or not positive.

    Quantity 0 gives NULL instead of a division error.
    """
    sales, qty, price = _col(sales), _col(qty), _col(price)
    quotient = _int_div(sales, F.nullif(qty, F.lit(0)))
    return F.when(price.isNull() | (price <= 0), quotient).otherwise(price)


def _int_div(a: Column, b: Column) -> Column:
    """Integer division truncating toward zero, as an INT."""
    return F.call_function("div", a, b).cast("int")
