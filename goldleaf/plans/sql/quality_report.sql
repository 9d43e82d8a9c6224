-- with: silver_customers, silver_demographics, silver_locations, silver_products, silver_categories, dim_product
-- One row per quality check with the number of rows it reports.
SELECT 'check_first_name_spaces' AS check_name, 'silver' AS layer, 'crm_cust_info' AS table_name, 'violation' AS kind,
       (SELECT count(*) FROM (
SELECT cst_firstname FROM silver_customers WHERE rtrim(cst_firstname, ' ') <> trim(cst_firstname, ' ')
) q) AS n_rows
UNION ALL
SELECT 'check_last_name_spaces' AS check_name, 'silver' AS layer, 'crm_cust_info' AS table_name, 'violation' AS kind,
       (SELECT count(*) FROM (
SELECT cst_lastname FROM silver_customers WHERE rtrim(cst_lastname, ' ') <> trim(cst_lastname, ' ')
) q) AS n_rows
UNION ALL
SELECT 'check_product_id' AS check_name, 'bronze' AS layer, 'crm_prd_info' AS table_name, 'violation' AS kind,
       (SELECT count(*) FROM (
SELECT prd_id, count(*) AS n FROM crm_prd_info GROUP BY prd_id HAVING count(*) > 1 OR prd_id IS NULL
) q) AS n_rows
UNION ALL
SELECT 'check_product_name_spaces' AS check_name, 'bronze' AS layer, 'crm_prd_info' AS table_name, 'violation' AS kind,
       (SELECT count(*) FROM (
SELECT prd_nm FROM crm_prd_info WHERE rtrim(prd_nm, ' ') <> trim(prd_nm, ' ')
) q) AS n_rows
UNION ALL
SELECT 'check_product_cost' AS check_name, 'bronze' AS layer, 'crm_prd_info' AS table_name, 'violation' AS kind,
       (SELECT count(*) FROM (
SELECT prd_cost FROM crm_prd_info WHERE prd_cost < 0 OR prd_cost IS NULL
) q) AS n_rows
UNION ALL
SELECT 'profile_product_line' AS check_name, 'bronze' AS layer, 'crm_prd_info' AS table_name, 'profile' AS kind,
       (SELECT count(*) FROM (
SELECT min(prd_line) AS prd_line FROM crm_prd_info GROUP BY upper(rtrim(prd_line, ' '))
) q) AS n_rows
UNION ALL
SELECT 'check_product_date_order' AS check_name, 'bronze' AS layer, 'crm_prd_info' AS table_name, 'violation' AS kind,
       (SELECT count(*) FROM (
SELECT * FROM crm_prd_info WHERE prd_end_dt < prd_start_dt
) q) AS n_rows
UNION ALL
SELECT 'check_order_date' AS check_name, 'bronze' AS layer, 'crm_sales_details' AS table_name, 'violation' AS kind,
       (SELECT count(*) FROM (
SELECT nullif(sls_order_dt, 0) AS sls_order_dt FROM crm_sales_details
WHERE sls_order_dt < 19000101 OR sls_order_dt > 20500101
) q) AS n_rows
UNION ALL
SELECT 'check_ship_date' AS check_name, 'bronze' AS layer, 'crm_sales_details' AS table_name, 'violation' AS kind,
       (SELECT count(*) FROM (
SELECT nullif(sls_ship_dt, 0) AS sls_ship_dt FROM crm_sales_details
WHERE sls_ship_dt < 19000101 OR sls_ship_dt > 20500101
) q) AS n_rows
UNION ALL
SELECT 'check_due_date' AS check_name, 'bronze' AS layer, 'crm_sales_details' AS table_name, 'violation' AS kind,
       (SELECT count(*) FROM (
SELECT nullif(sls_due_dt, 0) AS sls_due_dt FROM crm_sales_details
WHERE sls_due_dt < 19000101 OR sls_due_dt > 20500101
) q) AS n_rows
UNION ALL
SELECT 'check_sales_date_order' AS check_name, 'bronze' AS layer, 'crm_sales_details' AS table_name, 'violation' AS kind,
       (SELECT count(*) FROM (
SELECT * FROM crm_sales_details WHERE sls_order_dt > sls_due_dt
) q) AS n_rows
UNION ALL
SELECT 'check_sales_consistency' AS check_name, 'bronze' AS layer, 'crm_sales_details' AS table_name, 'violation' AS kind,
       (SELECT count(*) FROM (
SELECT
    sls_quantity,
    CASE WHEN sls_sales IS NULL OR sls_sales <= 0 OR sls_sales <> sls_quantity * abs(sls_price)
         THEN sls_quantity * abs(sls_price) ELSE sls_sales END AS sls_sales,
    CASE WHEN sls_price IS NULL OR sls_price <= 0
         THEN CAST(sls_sales // nullif(sls_quantity, 0) AS INTEGER) ELSE sls_price END AS sls_price
FROM crm_sales_details
WHERE NOT coalesce(sls_sales = sls_quantity * sls_price AND sls_sales > 0 AND sls_quantity > 0 AND sls_price > 0,
                   false)
) q) AS n_rows
UNION ALL
SELECT 'check_birth_date' AS check_name, 'silver' AS layer, 'erp_cust_az12' AS table_name, 'violation' AS kind,
       (SELECT count(*) FROM (
SELECT DISTINCT bdate FROM silver_demographics WHERE bdate < DATE '1924-01-01' OR bdate > DATE '2025-01-01'
) q) AS n_rows
UNION ALL
SELECT 'profile_gender' AS check_name, 'silver' AS layer, 'erp_cust_az12' AS table_name, 'profile' AS kind,
       (SELECT count(*) FROM (
SELECT DISTINCT gen FROM silver_demographics
) q) AS n_rows
UNION ALL
SELECT 'profile_country' AS check_name, 'bronze' AS layer, 'erp_loc_a101' AS table_name, 'profile' AS kind,
       (SELECT count(*) FROM (
SELECT min(cntry) AS cntry FROM erp_loc_a101 GROUP BY upper(rtrim(cntry, ' '))
) q) AS n_rows
UNION ALL
SELECT 'check_category_spaces' AS check_name, 'bronze' AS layer, 'erp_px_cat_g1v2' AS table_name, 'violation' AS kind,
       (SELECT count(*) FROM (
SELECT * FROM erp_px_cat_g1v2
WHERE rtrim(cat, ' ') <> trim(cat, ' ') OR rtrim(subcat, ' ') <> trim(subcat, ' ')
   OR rtrim(maintenance, ' ') <> trim(maintenance, ' ')
) q) AS n_rows
UNION ALL
SELECT 'profile_category' AS check_name, 'bronze' AS layer, 'erp_px_cat_g1v2' AS table_name, 'profile' AS kind,
       (SELECT count(*) FROM (
SELECT min(cat) AS cat FROM erp_px_cat_g1v2 GROUP BY upper(rtrim(cat, ' '))
) q) AS n_rows
UNION ALL
SELECT 'profile_subcategory' AS check_name, 'bronze' AS layer, 'erp_px_cat_g1v2' AS table_name, 'profile' AS kind,
       (SELECT count(*) FROM (
SELECT min(subcat) AS subcat FROM erp_px_cat_g1v2 GROUP BY upper(rtrim(subcat, ' '))
) q) AS n_rows
UNION ALL
SELECT 'profile_maintenance' AS check_name, 'bronze' AS layer, 'erp_px_cat_g1v2' AS table_name, 'profile' AS kind,
       (SELECT count(*) FROM (
SELECT min(maintenance) AS maintenance FROM erp_px_cat_g1v2 GROUP BY upper(rtrim(maintenance, ' '))
) q) AS n_rows
UNION ALL
SELECT 'profile_gender_integration' AS check_name, 'gold' AS layer, 'dim_customers' AS table_name, 'profile' AS kind,
       (SELECT count(*) FROM (
SELECT DISTINCT
    c.cst_gndr,
    d.gen,
    coalesce(nullif(c.cst_gndr, 'n/a'), d.gen, 'n/a') AS new_gen
FROM silver_customers c
LEFT JOIN silver_demographics d ON upper(rtrim(c.cst_key, ' ')) = upper(rtrim(d.cid, ' '))
LEFT JOIN silver_locations l ON upper(rtrim(c.cst_key, ' ')) = upper(rtrim(l.cid, ' '))
) q) AS n_rows
UNION ALL
SELECT 'check_current_product_key' AS check_name, 'gold' AS layer, 'dim_product' AS table_name, 'violation' AS kind,
       (SELECT count(*) FROM (
SELECT min(product_key) AS prd_key, count(*) AS n FROM dim_product
GROUP BY upper(rtrim(product_key, ' ')) HAVING count(*) > 1
) q) AS n_rows
