-- Every landed line with its target table, whether it is data, and its reject reason.
SELECT file_path, line_no, line, table_name, is_data, f,
    CASE WHEN is_data AND table_name IS NOT NULL THEN CASE
        WHEN table_name = 'crm_cust_info' THEN CASE
            WHEN len(f) <> 7 THEN 'field_count'
            WHEN (f[1] <> '' AND TRY_CAST(trim(f[1], ' ') AS BIGINT) IS NULL) OR (f[7] <> '' AND NOT coalesce(regexp_full_match(f[7], '\d{4}-\d{2}-\d{2}') AND try_strptime(f[7], '%Y-%m-%d') IS NOT NULL, false)) THEN 'bad_value'
            WHEN coalesce(length(f[2]) > 50, false) OR coalesce(length(f[3]) > 50, false) OR coalesce(length(f[4]) > 50, false) OR coalesce(length(f[5]) > 50, false) OR coalesce(length(f[6]) > 50, false) THEN 'too_long' END
        WHEN table_name = 'crm_prd_info' THEN CASE
            WHEN len(f) <> 7 THEN 'field_count'
            WHEN (f[1] <> '' AND TRY_CAST(trim(f[1], ' ') AS BIGINT) IS NULL) OR (f[4] <> '' AND TRY_CAST(trim(f[4], ' ') AS INTEGER) IS NULL) OR (f[6] <> '' AND NOT coalesce(regexp_full_match(f[6], '\d{4}-\d{2}-\d{2}( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?') AND try_strptime(substr(f[6], 1, 10), '%Y-%m-%d') IS NOT NULL, false)) OR (f[7] <> '' AND NOT coalesce(regexp_full_match(f[7], '\d{4}-\d{2}-\d{2}( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?') AND try_strptime(substr(f[7], 1, 10), '%Y-%m-%d') IS NOT NULL, false)) THEN 'bad_value'
            WHEN coalesce(length(f[2]) > 50, false) OR coalesce(length(f[3]) > 50, false) OR coalesce(length(f[5]) > 50, false) THEN 'too_long' END
        WHEN table_name = 'crm_sales_details' THEN CASE
            WHEN len(f) <> 9 THEN 'field_count'
            WHEN (f[3] <> '' AND TRY_CAST(trim(f[3], ' ') AS BIGINT) IS NULL) OR (f[4] <> '' AND TRY_CAST(trim(f[4], ' ') AS INTEGER) IS NULL) OR (f[5] <> '' AND TRY_CAST(trim(f[5], ' ') AS INTEGER) IS NULL) OR (f[6] <> '' AND TRY_CAST(trim(f[6], ' ') AS INTEGER) IS NULL) OR (f[7] <> '' AND TRY_CAST(trim(f[7], ' ') AS INTEGER) IS NULL) OR (f[8] <> '' AND TRY_CAST(trim(f[8], ' ') AS INTEGER) IS NULL) OR (f[9] <> '' AND TRY_CAST(trim(f[9], ' ') AS INTEGER) IS NULL) THEN 'bad_value'
            WHEN coalesce(length(f[1]) > 50, false) OR coalesce(length(f[2]) > 50, false) THEN 'too_long' END
        WHEN table_name = 'erp_cust_az12' THEN CASE
            WHEN len(f) <> 3 THEN 'field_count'
            WHEN (f[2] <> '' AND NOT coalesce(regexp_full_match(f[2], '\d{4}-\d{2}-\d{2}') AND try_strptime(f[2], '%Y-%m-%d') IS NOT NULL, false)) THEN 'bad_value'
            WHEN coalesce(length(f[1]) > 50, false) OR coalesce(length(f[3]) > 50, false) THEN 'too_long' END
        WHEN table_name = 'erp_loc_a101' THEN CASE
            WHEN len(f) <> 2 THEN 'field_count'
            WHEN false THEN 'bad_value'
            WHEN coalesce(length(f[1]) > 50, false) OR coalesce(length(f[2]) > 50, false) THEN 'too_long' END
        WHEN table_name = 'erp_px_cat_g1v2' THEN CASE
            WHEN len(f) <> 4 THEN 'field_count'
            WHEN false THEN 'bad_value'
            WHEN coalesce(length(f[1]) > 50, false) OR coalesce(length(f[2]) > 50, false) OR coalesce(length(f[3]) > 50, false) OR coalesce(length(f[4]) > 50, false) THEN 'too_long' END
    END END AS reason
FROM (
    SELECT file_path, line_no, line, CASE file_name WHEN 'cust_info.csv' THEN 'crm_cust_info' WHEN 'prd_info.csv' THEN 'crm_prd_info' WHEN 'sales_details.csv' THEN 'crm_sales_details' WHEN 'CUST_AZ12.csv' THEN 'erp_cust_az12' WHEN 'LOC_A101.csv' THEN 'erp_loc_a101' WHEN 'PX_CAT_G1V2.csv' THEN 'erp_px_cat_g1v2' END AS table_name,
           line_no > 1 AND regexp_replace(line, '\r$', '') <> '' AS is_data,
           string_split(regexp_replace(line, '\r$', ''), ',') AS f
    FROM (SELECT *, regexp_extract(file_path, '([^/]+)$', 1) AS file_name FROM source_csv_lines) l
) t
