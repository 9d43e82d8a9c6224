-- with: silver_customers
-- Cleaned first names that begin with a space.
SELECT cst_firstname FROM silver_customers WHERE rtrim(cst_firstname, ' ') <> trim(cst_firstname, ' ')
