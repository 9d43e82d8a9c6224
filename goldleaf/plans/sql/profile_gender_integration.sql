-- with: silver_customers, silver_demographics, silver_locations
-- Distinct combinations of CRM gender, ERP gender and the dimension's gender.
SELECT DISTINCT
    c.cst_gndr,
    d.gen,
    coalesce(nullif(c.cst_gndr, 'n/a'), d.gen, 'n/a') AS new_gen
FROM silver_customers c
LEFT JOIN silver_demographics d ON upper(rtrim(c.cst_key, ' ')) = upper(rtrim(d.cid, ' '))
LEFT JOIN silver_locations l ON upper(rtrim(c.cst_key, ' ')) = upper(rtrim(l.cid, ' '))
ORDER BY c.cst_gndr ASC NULLS FIRST, d.gen ASC NULLS FIRST
