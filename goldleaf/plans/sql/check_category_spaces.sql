-- Category rows whose category, subcategory or maintenance flag begins with a space.
SELECT * FROM erp_px_cat_g1v2
WHERE rtrim(cat, ' ') <> trim(cat, ' ') OR rtrim(subcat, ' ') <> trim(subcat, ' ')
   OR rtrim(maintenance, ' ') <> trim(maintenance, ' ')
