-- with: silver_products, silver_categories
-- Current products whose category id matches no category row.
SELECT p.prd_id AS product_id, p.prd_key AS product_key, p.cat_id AS category_id
FROM silver_products p
WHERE p.prd_end_dt IS NULL
  AND NOT EXISTS (SELECT 1 FROM silver_categories k WHERE upper(rtrim(k.id, ' ')) = upper(rtrim(p.cat_id, ' ')))
