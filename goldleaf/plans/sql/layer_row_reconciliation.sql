-- Raw versus cleaned row counts per source table.
SELECT table_name, bronze_rows, silver_rows, bronze_rows - silver_rows AS dropped FROM (
    SELECT 'crm_cust_info' AS table_name, (SELECT count(*) FROM crm_cust_info) AS bronze_rows,
           (SELECT count(DISTINCT cst_id) + max(CASE WHEN cst_id IS NULL THEN 1 ELSE 0 END) FROM crm_cust_info)
               AS silver_rows
    UNION ALL SELECT 'crm_prd_info', (SELECT count(*) FROM crm_prd_info), (SELECT count(*) FROM crm_prd_info)
    UNION ALL SELECT 'crm_sales_details', (SELECT count(*) FROM crm_sales_details),
                     (SELECT count(*) FROM crm_sales_details)
    UNION ALL SELECT 'erp_cust_az12', (SELECT count(*) FROM erp_cust_az12), (SELECT count(*) FROM erp_cust_az12)
    UNION ALL SELECT 'erp_loc_a101', (SELECT count(*) FROM erp_loc_a101), (SELECT count(*) FROM erp_loc_a101)
    UNION ALL SELECT 'erp_px_cat_g1v2', (SELECT count(*) FROM erp_px_cat_g1v2), (SELECT count(*) FROM erp_px_cat_g1v2)
) t
