-- Distinct raw subcat values, ignoring case and trailing spaces.
SELECT min(subcat) AS subcat FROM erp_px_cat_g1v2 GROUP BY upper(rtrim(subcat, ' '))
