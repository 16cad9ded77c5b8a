SELECT customer_id, run_date, expected_day, previous_run_date, previous_result, survey_result FROM (
  SELECT customer_id, run_date, expected_day, survey_result,
         lag(run_date) OVER (PARTITION BY customer_id ORDER BY run_date) AS previous_run_date,
         lag(survey_result) OVER (PARTITION BY customer_id ORDER BY run_date) AS previous_result
  FROM w WHERE customer_id IS NOT NULL
) WHERE previous_run_date IS NOT NULL AND previous_result <> survey_result
