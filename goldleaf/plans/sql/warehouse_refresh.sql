-- with: staged_lines, landed_crm_cust_info, landed_crm_prd_info, landed_crm_sales_details, landed_erp_cust_az12, landed_erp_loc_a101, landed_erp_px_cat_g1v2, silver_customers, silver_demographics, silver_locations, silver_products, silver_categories, silver_sales, dim_customers, dim_product, fact_sales
-- Row counts per layer and table after a full refresh from the landed files.
SELECT 'bronze' AS layer, 'crm_cust_info' AS table_name, (SELECT count(*) FROM crm_cust_info) AS row_count
UNION ALL SELECT 'bronze', 'crm_prd_info', (SELECT count(*) FROM crm_prd_info)
UNION ALL SELECT 'bronze', 'crm_sales_details', (SELECT count(*) FROM crm_sales_details)
UNION ALL SELECT 'bronze', 'erp_cust_az12', (SELECT count(*) FROM erp_cust_az12)
UNION ALL SELECT 'bronze', 'erp_loc_a101', (SELECT count(*) FROM erp_loc_a101)
UNION ALL SELECT 'bronze', 'erp_px_cat_g1v2', (SELECT count(*) FROM erp_px_cat_g1v2)
UNION ALL SELECT 'silver', 'crm_cust_info', (SELECT count(*) FROM silver_customers)
UNION ALL SELECT 'silver', 'crm_prd_info', (SELECT count(*) FROM silver_products)
UNION ALL SELECT 'silver', 'crm_sales_details', (SELECT count(*) FROM silver_sales)
UNION ALL SELECT 'silver', 'erp_cust_az12', (SELECT count(*) FROM silver_demographics)
UNION ALL SELECT 'silver', 'erp_loc_a101', (SELECT count(*) FROM silver_locations)
UNION ALL SELECT 'silver', 'erp_px_cat_g1v2', (SELECT count(*) FROM silver_categories)
UNION ALL SELECT 'gold', 'dim_customers', (SELECT count(*) FROM dim_customers)
UNION ALL SELECT 'gold', 'dim_product', (SELECT count(*) FROM dim_product)
UNION ALL SELECT 'gold', 'fact_sales', (SELECT count(*) FROM fact_sales)
