-- as: crm_sales_details
-- with: staged_lines
-- Typed raw crm_sales_details rows from the landed lines that load.
SELECT nullif(f[1], '') AS sls_ord_num, nullif(f[2], '') AS sls_prd_key, CAST(trim(nullif(f[3], ''), ' ') AS BIGINT) AS sls_cust_id, CAST(trim(nullif(f[4], ''), ' ') AS INTEGER) AS sls_order_dt, CAST(trim(nullif(f[5], ''), ' ') AS INTEGER) AS sls_ship_dt, CAST(trim(nullif(f[6], ''), ' ') AS INTEGER) AS sls_due_dt, CAST(trim(nullif(f[7], ''), ' ') AS INTEGER) AS sls_sales, CAST(trim(nullif(f[8], ''), ' ') AS INTEGER) AS sls_quantity, CAST(trim(nullif(f[9], ''), ' ') AS INTEGER) AS sls_price
FROM staged_lines WHERE table_name = 'crm_sales_details' AND is_data AND reason IS NULL
