-- with: silver_customers
-- Sales customer ids matching no cleaned customer, with line counts.
SELECT s.sls_cust_id, count(*) AS n FROM crm_sales_details s
WHERE s.sls_cust_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM silver_customers c WHERE c.cst_id = s.sls_cust_id)
GROUP BY s.sls_cust_id
