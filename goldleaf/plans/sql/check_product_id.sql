-- Raw product ids occurring more than once, and the NULL id whenever present.
SELECT prd_id, count(*) AS n FROM crm_prd_info GROUP BY prd_id HAVING count(*) > 1 OR prd_id IS NULL
