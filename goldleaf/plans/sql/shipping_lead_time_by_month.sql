-- with: silver_sales
-- Order-to-shipment days per order month; lines shipped before ordering counted apart.
SELECT CAST(date_trunc('month', sls_order_dt) AS DATE) AS order_month,
       count(*) FILTER (WHERE sls_ship_dt - sls_order_dt >= 0) AS shipped_lines,
       avg(sls_ship_dt - sls_order_dt) FILTER (WHERE sls_ship_dt - sls_order_dt >= 0) AS avg_days,
       CAST(max(sls_ship_dt - sls_order_dt) FILTER (WHERE sls_ship_dt - sls_order_dt >= 0) AS INTEGER) AS max_days,
       count(*) FILTER (WHERE sls_ship_dt - sls_order_dt < 0) AS early_lines
FROM silver_sales
WHERE sls_order_dt IS NOT NULL AND sls_ship_dt IS NOT NULL
GROUP BY 1
