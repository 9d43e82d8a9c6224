-- Distinct raw countries, ignoring case and trailing spaces, sorted.
SELECT min(cntry) AS cntry FROM erp_loc_a101 GROUP BY upper(rtrim(cntry, ' ')) ORDER BY cntry ASC NULLS FIRST
