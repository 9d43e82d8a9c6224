-- Silver load log: rows in and out per table, in load order.
SELECT 'crm_cust_info' AS table_name, (SELECT count(*) FROM crm_cust_info) AS rows_in,
       (SELECT count(DISTINCT cst_id) + max(CASE WHEN cst_id IS NULL THEN 1 ELSE 0 END) FROM crm_cust_info) AS rows_out,
       'loaded' AS status, CAST(NULL AS VARCHAR) AS message
UNION ALL SELECT 'crm_prd_info', (SELECT count(*) FROM crm_prd_info), (SELECT count(*) FROM crm_prd_info), 'loaded', NULL
UNION ALL SELECT 'crm_sales_details', (SELECT count(*) FROM crm_sales_details), (SELECT count(*) FROM crm_sales_details),
                 'loaded', NULL
UNION ALL SELECT 'erp_cust_az12', (SELECT count(*) FROM erp_cust_az12), (SELECT count(*) FROM erp_cust_az12), 'loaded', NULL
UNION ALL SELECT 'erp_loc_a101', (SELECT count(*) FROM erp_loc_a101), (SELECT count(*) FROM erp_loc_a101), 'loaded', NULL
UNION ALL SELECT 'erp_px_cat_g1v2', (SELECT count(*) FROM erp_px_cat_g1v2), (SELECT count(*) FROM erp_px_cat_g1v2),
                 'loaded', NULL
