-- Raw due dates outside the plausible integer range, 0 shown as NULL.
SELECT nullif(sls_due_dt, 0) AS sls_due_dt FROM crm_sales_details
WHERE sls_due_dt < 19000101 OR sls_due_dt > 20500101
