-- with: silver_demographics, silver_locations
-- Customer numbers repeated in cleaned demographics or locations.
SELECT 'demographics' AS source, min(cid) AS cid, count(*) AS n FROM silver_demographics
GROUP BY upper(rtrim(cid, ' ')) HAVING count(*) > 1
UNION ALL
SELECT 'locations' AS source, min(cid) AS cid, count(*) AS n FROM silver_locations
GROUP BY upper(rtrim(cid, ' ')) HAVING count(*) > 1
