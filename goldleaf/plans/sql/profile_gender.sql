-- with: silver_demographics
-- Distinct cleaned ERP genders.
SELECT DISTINCT gen FROM silver_demographics
