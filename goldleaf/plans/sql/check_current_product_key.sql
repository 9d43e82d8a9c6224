-- with: silver_products, silver_categories, dim_product
-- Short product keys repeated among current products after the category join.
SELECT min(product_key) AS prd_key, count(*) AS n FROM dim_product
GROUP BY upper(rtrim(product_key, ' ')) HAVING count(*) > 1
