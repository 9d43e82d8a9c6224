-- with: silver_customers, silver_demographics, silver_locations
-- Customer dimension: every cleaned customer with each matching ERP demographics and location row.
SELECT
    c.cst_id AS customer_id,
    c.cst_key AS customer_number,
    c.cst_firstname AS first_name,
    c.cst_lastname AS last_name,
    l.cntry AS country,
    c.cst_marital_status AS marital_status,
    coalesce(nullif(c.cst_gndr, 'n/a'), d.gen, 'n/a') AS gender,
    d.bdate AS birthdate,
    c.cst_create_date AS create_date
FROM silver_customers c
LEFT JOIN silver_demographics d ON upper(rtrim(c.cst_key, ' ')) = upper(rtrim(d.cid, ' '))
LEFT JOIN silver_locations l ON upper(rtrim(c.cst_key, ' ')) = upper(rtrim(l.cid, ' '))
