-- with: silver_demographics
-- Distinct cleaned birth dates before 1924-01-01 or after the cut-off.
SELECT DISTINCT bdate FROM silver_demographics WHERE bdate < DATE '1924-01-01' OR bdate > DATE '2025-01-01'
