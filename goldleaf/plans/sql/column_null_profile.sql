-- Rows, NULLs and blanks for every column of the six raw tables.
SELECT 'crm_cust_info' AS table_name, 'cst_id' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE cst_id IS NULL) AS nulls, CAST(NULL AS BIGINT) AS blanks FROM crm_cust_info
UNION ALL
SELECT 'crm_cust_info' AS table_name, 'cst_key' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE cst_key IS NULL) AS nulls, count(*) FILTER (WHERE trim(cst_key, ' ') = '') AS blanks FROM crm_cust_info
UNION ALL
SELECT 'crm_cust_info' AS table_name, 'cst_firstname' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE cst_firstname IS NULL) AS nulls, count(*) FILTER (WHERE trim(cst_firstname, ' ') = '') AS blanks FROM crm_cust_info
UNION ALL
SELECT 'crm_cust_info' AS table_name, 'cst_lastname' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE cst_lastname IS NULL) AS nulls, count(*) FILTER (WHERE trim(cst_lastname, ' ') = '') AS blanks FROM crm_cust_info
UNION ALL
SELECT 'crm_cust_info' AS table_name, 'cst_marital_status' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE cst_marital_status IS NULL) AS nulls, count(*) FILTER (WHERE trim(cst_marital_status, ' ') = '') AS blanks FROM crm_cust_info
UNION ALL
SELECT 'crm_cust_info' AS table_name, 'cst_gndr' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE cst_gndr IS NULL) AS nulls, count(*) FILTER (WHERE trim(cst_gndr, ' ') = '') AS blanks FROM crm_cust_info
UNION ALL
SELECT 'crm_cust_info' AS table_name, 'cst_create_date' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE cst_create_date IS NULL) AS nulls, CAST(NULL AS BIGINT) AS blanks FROM crm_cust_info
UNION ALL
SELECT 'crm_prd_info' AS table_name, 'prd_id' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE prd_id IS NULL) AS nulls, CAST(NULL AS BIGINT) AS blanks FROM crm_prd_info
UNION ALL
SELECT 'crm_prd_info' AS table_name, 'prd_key' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE prd_key IS NULL) AS nulls, count(*) FILTER (WHERE trim(prd_key, ' ') = '') AS blanks FROM crm_prd_info
UNION ALL
SELECT 'crm_prd_info' AS table_name, 'prd_nm' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE prd_nm IS NULL) AS nulls, count(*) FILTER (WHERE trim(prd_nm, ' ') = '') AS blanks FROM crm_prd_info
UNION ALL
SELECT 'crm_prd_info' AS table_name, 'prd_cost' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE prd_cost IS NULL) AS nulls, CAST(NULL AS BIGINT) AS blanks FROM crm_prd_info
UNION ALL
SELECT 'crm_prd_info' AS table_name, 'prd_line' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE prd_line IS NULL) AS nulls, count(*) FILTER (WHERE trim(prd_line, ' ') = '') AS blanks FROM crm_prd_info
UNION ALL
SELECT 'crm_prd_info' AS table_name, 'prd_start_dt' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE prd_start_dt IS NULL) AS nulls, CAST(NULL AS BIGINT) AS blanks FROM crm_prd_info
UNION ALL
SELECT 'crm_prd_info' AS table_name, 'prd_end_dt' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE prd_end_dt IS NULL) AS nulls, CAST(NULL AS BIGINT) AS blanks FROM crm_prd_info
UNION ALL
SELECT 'crm_sales_details' AS table_name, 'sls_ord_num' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE sls_ord_num IS NULL) AS nulls, count(*) FILTER (WHERE trim(sls_ord_num, ' ') = '') AS blanks FROM crm_sales_details
UNION ALL
SELECT 'crm_sales_details' AS table_name, 'sls_prd_key' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE sls_prd_key IS NULL) AS nulls, count(*) FILTER (WHERE trim(sls_prd_key, ' ') = '') AS blanks FROM crm_sales_details
UNION ALL
SELECT 'crm_sales_details' AS table_name, 'sls_cust_id' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE sls_cust_id IS NULL) AS nulls, CAST(NULL AS BIGINT) AS blanks FROM crm_sales_details
UNION ALL
SELECT 'crm_sales_details' AS table_name, 'sls_order_dt' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE sls_order_dt IS NULL) AS nulls, CAST(NULL AS BIGINT) AS blanks FROM crm_sales_details
UNION ALL
SELECT 'crm_sales_details' AS table_name, 'sls_ship_dt' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE sls_ship_dt IS NULL) AS nulls, CAST(NULL AS BIGINT) AS blanks FROM crm_sales_details
UNION ALL
SELECT 'crm_sales_details' AS table_name, 'sls_due_dt' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE sls_due_dt IS NULL) AS nulls, CAST(NULL AS BIGINT) AS blanks FROM crm_sales_details
UNION ALL
SELECT 'crm_sales_details' AS table_name, 'sls_sales' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE sls_sales IS NULL) AS nulls, CAST(NULL AS BIGINT) AS blanks FROM crm_sales_details
UNION ALL
SELECT 'crm_sales_details' AS table_name, 'sls_quantity' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE sls_quantity IS NULL) AS nulls, CAST(NULL AS BIGINT) AS blanks FROM crm_sales_details
UNION ALL
SELECT 'crm_sales_details' AS table_name, 'sls_price' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE sls_price IS NULL) AS nulls, CAST(NULL AS BIGINT) AS blanks FROM crm_sales_details
UNION ALL
SELECT 'erp_cust_az12' AS table_name, 'cid' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE cid IS NULL) AS nulls, count(*) FILTER (WHERE trim(cid, ' ') = '') AS blanks FROM erp_cust_az12
UNION ALL
SELECT 'erp_cust_az12' AS table_name, 'bdate' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE bdate IS NULL) AS nulls, CAST(NULL AS BIGINT) AS blanks FROM erp_cust_az12
UNION ALL
SELECT 'erp_cust_az12' AS table_name, 'gen' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE gen IS NULL) AS nulls, count(*) FILTER (WHERE trim(gen, ' ') = '') AS blanks FROM erp_cust_az12
UNION ALL
SELECT 'erp_loc_a101' AS table_name, 'cid' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE cid IS NULL) AS nulls, count(*) FILTER (WHERE trim(cid, ' ') = '') AS blanks FROM erp_loc_a101
UNION ALL
SELECT 'erp_loc_a101' AS table_name, 'cntry' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE cntry IS NULL) AS nulls, count(*) FILTER (WHERE trim(cntry, ' ') = '') AS blanks FROM erp_loc_a101
UNION ALL
SELECT 'erp_px_cat_g1v2' AS table_name, 'id' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE id IS NULL) AS nulls, count(*) FILTER (WHERE trim(id, ' ') = '') AS blanks FROM erp_px_cat_g1v2
UNION ALL
SELECT 'erp_px_cat_g1v2' AS table_name, 'cat' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE cat IS NULL) AS nulls, count(*) FILTER (WHERE trim(cat, ' ') = '') AS blanks FROM erp_px_cat_g1v2
UNION ALL
SELECT 'erp_px_cat_g1v2' AS table_name, 'subcat' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE subcat IS NULL) AS nulls, count(*) FILTER (WHERE trim(subcat, ' ') = '') AS blanks FROM erp_px_cat_g1v2
UNION ALL
SELECT 'erp_px_cat_g1v2' AS table_name, 'maintenance' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE maintenance IS NULL) AS nulls, count(*) FILTER (WHERE trim(maintenance, ' ') = '') AS blanks FROM erp_px_cat_g1v2
