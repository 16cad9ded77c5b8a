SELECT customer_id, net_sales, survey_result, survey_response_id AS response_id
FROM w WHERE sale_made = 'Yes' AND survey_reason IS NOT NULL
