-- with: silver_customers, silver_demographics, silver_locations, silver_products, silver_categories, silver_sales, dim_customers, dim_product, fact_sales
-- Row counts of the three published gold views.
SELECT 'dim_customers' AS view_name, (SELECT count(*) FROM dim_customers) AS row_count
UNION ALL SELECT 'dim_product', (SELECT count(*) FROM dim_product)
UNION ALL SELECT 'fact_sales', (SELECT count(*) FROM fact_sales)
