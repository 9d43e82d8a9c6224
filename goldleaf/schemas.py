"""Declared schemas of the three layers. Every column is nullable.

Schemas are fixed, never inferred: raw extracts are read with these types and
cleaned tables are written with them.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Raw (bronze) tables, in source column order.
BRONZE_DDL = {
    "crm_cust_info": "cst_id BIGINT, cst_key STRING, cst_firstname STRING, cst_lastname STRING, "
                     "cst_marital_status STRING, cst_gndr STRING, cst_create_date DATE",
    "crm_prd_info": "prd_id BIGINT, prd_key STRING, prd_nm STRING, prd_cost INT, prd_line STRING, "
                    "prd_start_dt TIMESTAMP_NTZ, prd_end_dt TIMESTAMP_NTZ",
    "crm_sales_details": "sls_ord_num STRING, sls_prd_key STRING, sls_cust_id BIGINT, sls_order_dt INT, "
                         "sls_ship_dt INT, sls_due_dt INT, sls_sales INT, sls_quantity INT, sls_price INT",
    "erp_cust_az12": "cid STRING, bdate DATE, gen STRING",
    "erp_loc_a101": "cid STRING, cntry STRING",
    "erp_px_cat_g1v2": "id STRING, cat STRING, subcat STRING, maintenance STRING",
}

# Cleaned (silver) tables; each ends with the load stamp.
SILVER_DDL = {
    "crm_cust_info": "cst_id BIGINT, cst_key STRING, cst_firstname STRING, cst_lastname STRING, "
                     "cst_marital_status STRING, cst_gndr STRING, cst_create_date DATE, "
                     "dwh_create_date TIMESTAMP_NTZ",
    "crm_prd_info": "prd_id BIGINT, cat_id STRING, prd_key STRING, prd_nm STRING, prd_cost INT, "
                    "prd_line STRING, prd_start_dt DATE, prd_end_dt DATE, dwh_create_date TIMESTAMP_NTZ",
    "crm_sales_details": "sls_ord_num STRING, sls_prd_key STRING, sls_cust_id BIGINT, sls_order_dt DATE, "
                         "sls_ship_dt DATE, sls_due_dt DATE, sls_sales INT, sls_quantity INT, sls_price INT, "
                         "dwh_create_date TIMESTAMP_NTZ",
    "erp_cust_az12": "cid STRING, bdate DATE, gen STRING, dwh_create_date TIMESTAMP_NTZ",
    "erp_loc_a101": "cid STRING, cntry STRING, dwh_create_date TIMESTAMP_NTZ",
    "erp_px_cat_g1v2": "id STRING, cat STRING, subcat STRING, maintenance STRING, dwh_create_date TIMESTAMP_NTZ",
}

# Published (gold) views.
GOLD_DDL = {
    "dim_customers": "customer_id BIGINT, customer_number STRING, first_name STRING, last_name STRING, "
                     "country STRING, marital_status STRING, gender STRING, birthdate DATE, create_date DATE",
    "dim_product": "product_id BIGINT, product_key STRING, product_name STRING, category_id STRING, "
                   "category STRING, subcategory STRING, maintenance STRING, cost INT, product_line STRING, "
                   "start_date DATE",
    "fact_sales": "order_number STRING, product_key STRING, product_name STRING, customer_number STRING, "
                  "order_date DATE, shipping_date DATE, due_date DATE, sales_amount INT, quantity INT, price INT",
}

SOURCE_TABLES = tuple(BRONZE_DDL)

# Longest text a raw or cleaned column may hold.
TEXT_WIDTH = 50


_TYPES = {
    "BIGINT": LongType(),
    "INT": IntegerType(),
    "STRING": StringType(),
    "DATE": DateType(),
    "TIMESTAMP_NTZ": TimestampNTZType(),
    "DOUBLE": DoubleType(),
    "BOOLEAN": BooleanType(),
}


def schema_of(ddl: str) -> StructType:
    """StructType of a flat ``name TYPE, ...`` list; every field nullable."""
    fields = []
    for item in ddl.split(","):
        name, type_name = item.split()
        fields.append(StructField(name, _TYPES[type_name], True))
    return StructType(fields)


def column_names(ddl: str) -> list[str]:
    return [item.split()[0] for item in ddl.split(",")]


def bronze_schema(table: str) -> StructType:
    return schema_of(BRONZE_DDL[table])


def silver_schema(table: str) -> StructType:
    return schema_of(SILVER_DDL[table])
