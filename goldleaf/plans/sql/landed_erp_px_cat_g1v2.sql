-- as: erp_px_cat_g1v2
-- with: staged_lines
-- Typed raw erp_px_cat_g1v2 rows from the landed lines that load.
SELECT nullif(f[1], '') AS id, nullif(f[2], '') AS cat, nullif(f[3], '') AS subcat, nullif(f[4], '') AS maintenance
FROM staged_lines WHERE table_name = 'erp_px_cat_g1v2' AND is_data AND reason IS NULL
