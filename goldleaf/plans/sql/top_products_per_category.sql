-- with: silver_sales, silver_products, silver_categories, dim_product
-- The ten best-selling current products of each category.
SELECT category, rank, product_id, product_key, product_name, sales_amount FROM (
    SELECT p.category, p.product_id, p.product_key, p.product_name,
           CAST(coalesce(a.amount, 0) AS BIGINT) AS sales_amount,
           CAST(row_number() OVER (PARTITION BY p.category
                                   ORDER BY coalesce(a.amount, 0) DESC, p.product_key ASC NULLS FIRST,
                                            p.product_id ASC NULLS FIRST) AS INTEGER) AS rank
    FROM dim_product p
    LEFT JOIN (SELECT upper(rtrim(sls_prd_key, ' ')) AS k, sum(sls_sales) AS amount FROM silver_sales
               GROUP BY 1) a ON a.k = upper(rtrim(p.product_key, ' '))
) t
WHERE rank <= 10
