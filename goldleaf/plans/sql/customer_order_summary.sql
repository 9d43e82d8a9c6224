-- with: silver_sales, silver_customers
-- Orders, lines, amount and first and last order date per customer with sales.
SELECT c.cst_id AS customer_id, c.cst_key AS customer_number, count(DISTINCT s.sls_ord_num) AS orders,
       count(*) AS lines, CAST(sum(s.sls_sales) AS BIGINT) AS sales_amount,
       min(s.sls_order_dt) AS first_order_date, max(s.sls_order_dt) AS last_order_date
FROM silver_customers c
JOIN silver_sales s ON s.sls_cust_id = c.cst_id
WHERE c.cst_id IS NOT NULL
GROUP BY c.cst_id, c.cst_key
