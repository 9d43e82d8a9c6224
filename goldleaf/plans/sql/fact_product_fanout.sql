-- with: silver_sales, silver_products, silver_categories, dim_product
-- Product numbers current under several dimension rows, and the extra fact rows they cause.
SELECT g.product_key, g.n_matches, coalesce(l.n_lines, 0) AS n_lines,
       coalesce(l.n_lines, 0) * (g.n_matches - 1) AS extra_rows
FROM (SELECT upper(rtrim(product_key, ' ')) AS k, min(product_key) AS product_key, count(*) AS n_matches
      FROM dim_product WHERE product_key IS NOT NULL
      GROUP BY upper(rtrim(product_key, ' ')) HAVING count(*) > 1) g
LEFT JOIN (SELECT upper(rtrim(sls_prd_key, ' ')) AS k, count(*) AS n_lines FROM silver_sales
           GROUP BY upper(rtrim(sls_prd_key, ' '))) l ON l.k = g.k
