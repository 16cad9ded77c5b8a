SELECT * EXCLUDE (survey_reason, survey_response_id, last_sale_ts) FROM w
