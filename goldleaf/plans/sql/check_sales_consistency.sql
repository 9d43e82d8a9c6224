-- Raw lines whose amount, quantity and price disagree or are missing, with repaired amount and price.
SELECT
    sls_quantity,
    CASE WHEN sls_sales IS NULL OR sls_sales <= 0 OR sls_sales <> sls_quantity * abs(sls_price)
         THEN sls_quantity * abs(sls_price) ELSE sls_sales END AS sls_sales,
    CASE WHEN sls_price IS NULL OR sls_price <= 0
         THEN CAST(sls_sales // nullif(sls_quantity, 0) AS INTEGER) ELSE sls_price END AS sls_price
FROM crm_sales_details
WHERE NOT coalesce(sls_sales = sls_quantity * sls_price AND sls_sales > 0 AND sls_quantity > 0 AND sls_price > 0,
                   false)
ORDER BY sls_quantity ASC NULLS FIRST
