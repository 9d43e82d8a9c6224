-- as: crm_prd_info
-- with: staged_lines
-- Typed raw crm_prd_info rows from the landed lines that load.
SELECT CAST(trim(nullif(f[1], ''), ' ') AS BIGINT) AS prd_id, nullif(f[2], '') AS prd_key, nullif(f[3], '') AS prd_nm, CAST(trim(nullif(f[4], ''), ' ') AS INTEGER) AS prd_cost, nullif(f[5], '') AS prd_line, CAST(nullif(f[6], '') AS TIMESTAMP) AS prd_start_dt, CAST(nullif(f[7], '') AS TIMESTAMP) AS prd_end_dt
FROM staged_lines WHERE table_name = 'crm_prd_info' AND is_data AND reason IS NULL
