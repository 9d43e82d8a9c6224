-- with: silver_products, silver_categories, dim_product
-- Current catalog size and average unit cost per category and subcategory.
SELECT category, subcategory, count(*) AS current_products, avg(cost) AS avg_cost
FROM dim_product
GROUP BY 1, 2
