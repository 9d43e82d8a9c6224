-- with: silver_sales, silver_customers, silver_demographics, silver_locations, dim_customers
-- Sales totals per customer country and order year.
SELECT c.country, CAST(year(s.sls_order_dt) AS INTEGER) AS order_year, count(*) AS lines,
       CAST(sum(s.sls_quantity) AS BIGINT) AS quantity, CAST(sum(s.sls_sales) AS BIGINT) AS sales_amount
FROM silver_sales s
LEFT JOIN dim_customers c ON s.sls_cust_id = c.customer_id
GROUP BY 1, 2
