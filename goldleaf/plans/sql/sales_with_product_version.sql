-- with: silver_sales, silver_products
-- Each sales line with the product version valid on its order date.
SELECT s.sls_ord_num AS order_number, s.sls_prd_key AS product_key, s.sls_order_dt AS order_date,
       p.prd_id AS product_id, p.prd_nm AS product_name, p.prd_cost AS cost, s.sls_sales AS sales_amount
FROM silver_sales s
LEFT JOIN silver_products p
  ON upper(rtrim(s.sls_prd_key, ' ')) = upper(rtrim(p.prd_key, ' '))
 AND p.prd_start_dt <= s.sls_order_dt
 AND (p.prd_end_dt IS NULL OR s.sls_order_dt < p.prd_end_dt)
