-- with: silver_customers, silver_demographics
-- Customers whose CRM and ERP genders are both stated and differ.
SELECT c.cst_id AS customer_id, c.cst_key AS customer_number, c.cst_gndr AS crm_gender, d.gen AS erp_gender
FROM silver_customers c
JOIN silver_demographics d ON upper(rtrim(c.cst_key, ' ')) = upper(rtrim(d.cid, ' '))
WHERE c.cst_gndr IN ('Female', 'Male') AND d.gen IN ('Female', 'Male') AND c.cst_gndr <> d.gen
