-- with: silver_sales, silver_customers, silver_demographics, silver_locations, dim_customers
-- Sales totals per customer age band (completed years at 2025-01-01).
SELECT age_band, count(*) AS lines, CAST(sum(sls_quantity) AS BIGINT) AS quantity,
       CAST(sum(sls_sales) AS BIGINT) AS sales_amount
FROM (
    SELECT s.sls_quantity, s.sls_sales,
           CASE WHEN c.birthdate IS NULL THEN 'unknown'
                WHEN age < 25 THEN 'under 25' WHEN age < 35 THEN '25-34' WHEN age < 45 THEN '35-44'
                WHEN age < 55 THEN '45-54' WHEN age < 65 THEN '55-64' ELSE '65 and over' END AS age_band
    FROM silver_sales s
    LEFT JOIN (
        SELECT customer_id, birthdate,
               2025 - year(birthdate)
                 - CASE WHEN 101 < month(birthdate) * 100 + day(birthdate) THEN 1 ELSE 0 END AS age
        FROM dim_customers
    ) c ON s.sls_cust_id = c.customer_id
) t
GROUP BY age_band
