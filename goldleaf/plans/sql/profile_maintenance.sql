-- Distinct raw maintenance values, ignoring case and trailing spaces.
SELECT min(maintenance) AS maintenance FROM erp_px_cat_g1v2 GROUP BY upper(rtrim(maintenance, ' '))
