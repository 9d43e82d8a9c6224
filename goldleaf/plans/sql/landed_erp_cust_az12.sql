-- as: erp_cust_az12
-- with: staged_lines
-- Typed raw erp_cust_az12 rows from the landed lines that load.
SELECT nullif(f[1], '') AS cid, CAST(nullif(f[2], '') AS DATE) AS bdate, nullif(f[3], '') AS gen
FROM staged_lines WHERE table_name = 'erp_cust_az12' AND is_data AND reason IS NULL
