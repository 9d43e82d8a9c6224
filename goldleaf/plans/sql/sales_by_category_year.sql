-- with: silver_sales, silver_products, silver_categories, dim_product
-- Sales totals per product category and order year.
SELECT p.category, CAST(year(s.sls_order_dt) AS INTEGER) AS order_year, count(*) AS lines,
       CAST(sum(s.sls_quantity) AS BIGINT) AS quantity, CAST(sum(s.sls_sales) AS BIGINT) AS sales_amount
FROM silver_sales s
LEFT JOIN dim_product p ON upper(rtrim(s.sls_prd_key, ' ')) = upper(rtrim(p.product_key, ' '))
GROUP BY 1, 2
