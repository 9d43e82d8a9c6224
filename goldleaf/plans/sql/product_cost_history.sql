-- Each product version's cost next to the cost of the version before it in its raw-key history.
SELECT
    prd_id AS product_id,
    replace(substr(prd_key, 1, 5), '-', '_') AS category_id,
    substr(prd_key, 7) AS product_key,
    CAST(prd_start_dt AS DATE) AS start_date,
    CAST(lead(prd_start_dt) OVER w AS DATE) AS end_date,
    coalesce(prd_cost, 0) AS cost,
    lag(coalesce(prd_cost, 0)) OVER w AS previous_cost,
    coalesce(prd_cost, 0) - lag(coalesce(prd_cost, 0)) OVER w AS cost_change
FROM crm_prd_info
WINDOW w AS (
    PARTITION BY upper(rtrim(prd_key, ' '))
    ORDER BY prd_start_dt ASC NULLS FIRST, prd_id ASC NULLS FIRST, prd_key ASC NULLS FIRST,
             prd_nm ASC NULLS FIRST, prd_cost ASC NULLS FIRST, prd_line ASC NULLS FIRST,
             prd_end_dt ASC NULLS FIRST
)
