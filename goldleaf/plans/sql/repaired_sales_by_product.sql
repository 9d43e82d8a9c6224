-- Share of raw sales lines per product number whose amount or price the cleaning repairs.
SELECT min(sls_prd_key) AS sls_prd_key, count(*) AS lines,
       count(*) FILTER (WHERE coalesce(sls_sales IS NULL OR sls_sales <= 0
                                       OR sls_sales <> sls_quantity * abs(sls_price), false)
                             OR sls_price IS NULL OR sls_price <= 0) AS repaired_lines,
       count(*) FILTER (WHERE coalesce(sls_sales IS NULL OR sls_sales <= 0
                                       OR sls_sales <> sls_quantity * abs(sls_price), false)
                             OR sls_price IS NULL OR sls_price <= 0) / count(*) AS repaired_share
FROM crm_sales_details
GROUP BY upper(rtrim(sls_prd_key, ' '))
