-- Distinct raw product line codes, ignoring case and trailing spaces.
SELECT min(prd_line) AS prd_line FROM crm_prd_info GROUP BY upper(rtrim(prd_line, ' '))
