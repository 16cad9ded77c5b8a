SELECT * EXCLUDE (run_date, survey_reason, survey_response_id, last_sale_ts) FROM w
