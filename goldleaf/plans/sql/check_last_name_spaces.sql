-- with: silver_customers
-- Cleaned last names that begin with a space.
SELECT cst_lastname FROM silver_customers WHERE rtrim(cst_lastname, ' ') <> trim(cst_lastname, ' ')
