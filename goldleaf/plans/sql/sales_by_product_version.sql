-- with: silver_sales, silver_products
-- Sales totals per distinct product version over its validity period.
SELECT v.product_id, v.product_key, v.start_date, v.end_date,
       count(s.sls_order_dt) AS lines, CAST(sum(s.sls_quantity) AS BIGINT) AS quantity,
       CAST(sum(s.sls_sales) AS BIGINT) AS sales_amount
FROM (SELECT DISTINCT prd_id AS product_id, prd_key AS product_key, prd_start_dt AS start_date,
             prd_end_dt AS end_date FROM silver_products) v
LEFT JOIN silver_sales s
  ON upper(rtrim(s.sls_prd_key, ' ')) = upper(rtrim(v.product_key, ' '))
 AND s.sls_order_dt IS NOT NULL
 AND v.start_date <= s.sls_order_dt
 AND (v.end_date IS NULL OR s.sls_order_dt < v.end_date)
GROUP BY 1, 2, 3, 4
