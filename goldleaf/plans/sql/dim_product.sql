-- with: silver_products, silver_categories
-- Product dimension: current versions with each matching category row.
SELECT
    p.prd_id AS product_id,
    p.prd_key AS product_key,
    p.prd_nm AS product_name,
    p.cat_id AS category_id,
    k.cat AS category,
    k.subcat AS subcategory,
    k.maintenance AS maintenance,
    p.prd_cost AS cost,
    p.prd_line AS product_line,
    p.prd_start_dt AS start_date
FROM silver_products p
LEFT JOIN silver_categories k ON upper(rtrim(p.cat_id, ' ')) = upper(rtrim(k.id, ' '))
WHERE p.prd_end_dt IS NULL
