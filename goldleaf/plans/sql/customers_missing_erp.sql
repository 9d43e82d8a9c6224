-- with: silver_customers, silver_demographics, silver_locations
-- Cleaned customers without ERP demographics, location, or both.
SELECT * FROM (
    SELECT
        c.cst_id AS customer_id,
        c.cst_key AS customer_number,
        EXISTS (SELECT 1 FROM silver_demographics d
                WHERE upper(rtrim(d.cid, ' ')) = upper(rtrim(c.cst_key, ' '))) AS has_demographics,
        EXISTS (SELECT 1 FROM silver_locations l
                WHERE upper(rtrim(l.cid, ' ')) = upper(rtrim(c.cst_key, ' '))) AS has_location
    FROM silver_customers c
) t
WHERE NOT (has_demographics AND has_location)
