-- with: silver_sales, silver_customers
-- Customers with lines, lines and amount per registration-year cohort and order year.
SELECT CAST(year(c.cst_create_date) AS INTEGER) AS cohort_year, CAST(year(s.sls_order_dt) AS INTEGER) AS order_year,
       count(DISTINCT c.cst_id) AS customers, count(*) AS lines, CAST(sum(s.sls_sales) AS BIGINT) AS sales_amount
FROM silver_sales s
JOIN silver_customers c ON s.sls_cust_id = c.cst_id
GROUP BY 1, 2
