-- with: silver_customers, silver_demographics, silver_locations, dim_customers
-- Customer dimension rows per country and gender.
SELECT country, gender, count(*) AS customers, count(DISTINCT customer_number) AS customer_numbers
FROM dim_customers
GROUP BY 1, 2
