-- Distinct raw cat values, ignoring case and trailing spaces.
SELECT min(cat) AS cat FROM erp_px_cat_g1v2 GROUP BY upper(rtrim(cat, ' '))
