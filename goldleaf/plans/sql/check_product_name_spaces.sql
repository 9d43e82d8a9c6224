-- Raw product names that begin with a space.
SELECT prd_nm FROM crm_prd_info WHERE rtrim(prd_nm, ' ') <> trim(prd_nm, ' ')
