-- with: silver_sales, silver_products, silver_categories, dim_product
-- Sales product numbers matching no current product, with line counts.
SELECT s.sls_prd_key, count(*) AS n FROM silver_sales s
WHERE NOT EXISTS (SELECT 1 FROM dim_product p
                  WHERE upper(rtrim(p.product_key, ' ')) = upper(rtrim(s.sls_prd_key, ' ')))
GROUP BY s.sls_prd_key
