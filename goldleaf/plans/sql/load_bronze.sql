-- with: staged_lines
-- One log row per landed file: lines read, loaded and rejected, and the status.
SELECT file_path, table_name,
       count(*) FILTER (WHERE is_data) AS rows_read,
       count(*) FILTER (WHERE is_data AND reason IS NULL) AS rows_loaded,
       count(*) FILTER (WHERE reason IS NOT NULL) AS rows_rejected,
       CASE WHEN count(*) FILTER (WHERE reason IS NOT NULL) > 10 THEN 'failed' ELSE 'loaded' END AS status
FROM staged_lines
WHERE table_name IS NOT NULL
GROUP BY file_path, table_name
