-- Raw product versions whose stated end precedes their start.
SELECT * FROM crm_prd_info WHERE prd_end_dt < prd_start_dt
