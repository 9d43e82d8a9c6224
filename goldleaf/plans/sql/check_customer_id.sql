-- Raw customer ids registered more than once, and the NULL id whenever present.
SELECT cst_id, count(*) AS n FROM crm_cust_info GROUP BY cst_id HAVING count(*) > 1 OR cst_id IS NULL
