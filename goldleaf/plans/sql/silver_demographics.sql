-- ERP demographics: NAS prefix removed, future birth dates cleared, gender standardised.
SELECT
    CASE WHEN upper(cid) LIKE 'NAS%' THEN substr(cid, 4) ELSE cid END AS cid,
    CASE WHEN bdate > DATE '2025-01-01' THEN NULL ELSE bdate END AS bdate,
    CASE WHEN upper(trim(gen, ' ')) IN ('F', 'FEMALE') THEN 'Female'
         WHEN upper(trim(gen, ' ')) IN ('M', 'MALE') THEN 'Male'
         ELSE 'n/a' END AS gen,
    TIMESTAMP '2025-01-01 00:00:00' AS dwh_create_date
FROM erp_cust_az12
