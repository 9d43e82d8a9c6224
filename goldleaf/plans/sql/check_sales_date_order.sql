-- Raw sales lines ordered after their due date.
SELECT * FROM crm_sales_details WHERE sls_order_dt > sls_due_dt
