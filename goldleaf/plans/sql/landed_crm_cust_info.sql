-- as: crm_cust_info
-- with: staged_lines
-- Typed raw crm_cust_info rows from the landed lines that load.
SELECT CAST(trim(nullif(f[1], ''), ' ') AS BIGINT) AS cst_id, nullif(f[2], '') AS cst_key, nullif(f[3], '') AS cst_firstname, nullif(f[4], '') AS cst_lastname, nullif(f[5], '') AS cst_marital_status, nullif(f[6], '') AS cst_gndr, CAST(nullif(f[7], '') AS DATE) AS cst_create_date
FROM staged_lines WHERE table_name = 'crm_cust_info' AND is_data AND reason IS NULL
