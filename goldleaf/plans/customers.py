"""Customers over time and against each other: version history and purchase scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from goldleaf.operators import count_below, latest_per_key
from goldleaf.plans.reports import customer_order_summary
from goldleaf.plans.silver import CUSTOMER_TIE_BREAK, SilverTables, clean_customers
from goldleaf.settings import RunClock
from goldleaf.sources.scratch import stored

VERSION_COLUMNS = ("cst_key", "cst_firstname", "cst_lastname", "cst_marital_status", "cst_gndr")
SCORES = 5


def customer_history(raw: DataFrame) -> DataFrame:
    """The versions of each customer from repeated registrations, with the dates they were valid.

    Of registrations on one date, the one that the cleaned table prefers counts; a missing date comes before all
    others. Neighbouring registrations that agree after cleaning are one version, so a value that returns after a
    change begins a new one. Dates are settled before a customer's registrations meet, so a hot customer has at most
    one row for each date there.
    """
    ties = [F.col(c).asc_nulls_first() for c in CUSTOMER_TIE_BREAK]
    daily = latest_per_key(raw.where("cst_id is not null"), ["cst_id", "cst_create_date"], ties)
    by_date = Window.partitionBy("cst_id").orderBy(F.col("cst_create_date").asc_nulls_first())
    state = F.struct(*VERSION_COLUMNS)
    cleaned = clean_customers(daily, RunClock().loaded_at).withColumn("same", state.eqNullSafe(F.lag(state).over(by_date)))
    return cleaned.where("not same").select(
        F.col("cst_id").alias("customer_id"), F.col("cst_key").alias("customer_number"), F.col("cst_firstname").alias("first_name"),
        F.col("cst_lastname").alias("last_name"), F.col("cst_marital_status").alias("marital_status"),
        F.col("cst_gndr").alias("gender"), F.col("cst_create_date").alias("valid_from"),
        F.lead("cst_create_date").over(by_date).alias("valid_to"))


def customer_rfm_scores(silver: SilverTables) -> DataFrame:
    """Recency, frequency and amount of each customer's purchases, scored from 1 to 5 against all others.

    A score depends on the share of customers with a strictly worse value, so equal values score equally.
    """
    customers = customer_order_summary(silver).where("last_order_date is not null").select(
        "customer_id", "customer_number", "last_order_date", "orders", F.coalesce("sales_amount", F.lit(0)).alias("sales_amount"))
    customers = scored = stored(customers, "buying-customers")  # read once for each measure
    total = customers.agg(F.count(F.lit(1))).scalar()
    for value, score in (("last_order_date", "recency_score"), ("orders", "frequency_score"), ("sales_amount", "monetary_score")):
        worse = count_below(customers, value, "worse")
        scored = scored.join(worse, value).withColumn(score, (1 + F.floor(SCORES * F.col("worse") / total)).cast("int")).drop("worse")
    return scored.select(*customers.columns, "recency_score", "frequency_score", "monetary_score")
