"""Raw extracts stored as one Parquet dataset per table in a folder.

Tables are read with their declared schema (never inferred), so a scan only
touches the columns and row groups a query needs: projections and filters are
pushed into the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from goldleaf.schemas import BRONZE_DDL, bronze_schema
from goldleaf.sources.catalog import table_scan


def read_raw(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """One raw table from ``{folder}/{table}.parquet`` with its declared schema."""
    return spark.read.schema(bronze_schema(table)).parquet(f"{folder.rstrip('/')}/{table}.parquet")


class TableSet:
    """The six source entities under one layer; subclasses define ``table``."""

    def table(self, name: str) -> DataFrame:
        raise NotImplementedError

    @property
    def customers(self) -> DataFrame:
        return self.table("crm_cust_info")

    @property
    def products(self) -> DataFrame:
        return self.table("crm_prd_info")

    @property
    def sales(self) -> DataFrame:
        return self.table("crm_sales_details")

    @property
    def demographics(self) -> DataFrame:
        return self.table("erp_cust_az12")

    @property
    def locations(self) -> DataFrame:
        return self.table("erp_loc_a101")

    @property
    def categories(self) -> DataFrame:
        return self.table("erp_px_cat_g1v2")


class RawTables(TableSet):
    """The six raw source tables of one extract folder, read lazily."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def table(self, name: str) -> DataFrame:
        if name not in BRONZE_DDL:
            raise KeyError(f"unknown raw table {name!r}")
        return read_raw(self.spark, self.folder, name)


class CatalogTables(TableSet):
    """The six tables of one catalog database (a stored bronze or silver layer)."""

    def __init__(self, spark: SparkSession, database: str):
        self.spark = spark
        self.database = database

    def table(self, name: str) -> DataFrame:
        return table_scan(self.spark, f"{self.database}.{name}")
