-- Raw yyyymmdd sales dates that name no calendar day.
SELECT sls_ord_num, sls_prd_key, column_name, value FROM (
    SELECT sls_ord_num, sls_prd_key, 'sls_order_dt' AS column_name, sls_order_dt AS value FROM crm_sales_details
    UNION ALL
    SELECT sls_ord_num, sls_prd_key, 'sls_ship_dt', sls_ship_dt FROM crm_sales_details
    UNION ALL
    SELECT sls_ord_num, sls_prd_key, 'sls_due_dt', sls_due_dt FROM crm_sales_details
) t
WHERE value IS NOT NULL AND length(CAST(value AS VARCHAR)) = 8
  AND try_strptime(CAST(value AS VARCHAR), '%Y%m%d') IS NULL
