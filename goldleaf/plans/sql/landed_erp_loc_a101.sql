-- as: erp_loc_a101
-- with: staged_lines
-- Typed raw erp_loc_a101 rows from the landed lines that load.
SELECT nullif(f[1], '') AS cid, nullif(f[2], '') AS cntry
FROM staged_lines WHERE table_name = 'erp_loc_a101' AND is_data AND reason IS NULL
