-- Raw ship dates outside the plausible integer range, 0 shown as NULL.
SELECT nullif(sls_ship_dt, 0) AS sls_ship_dt FROM crm_sales_details
WHERE sls_ship_dt < 19000101 OR sls_ship_dt > 20500101
