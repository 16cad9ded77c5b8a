SELECT customer_id, arg_max_null(customer_name, run_date) AS customer_name, arg_max_null(territory, run_date) AS territory,
       count(*) FILTER (WHERE survey_result = 'Missed Stop') AS missed_days, count(*) AS due_days,
       min(expected_day) FILTER (WHERE survey_result = 'Missed Stop') AS first_missed,
       max(expected_day) FILTER (WHERE survey_result = 'Missed Stop') AS last_missed
FROM w GROUP BY customer_id
HAVING count(*) FILTER (WHERE survey_result = 'Missed Stop') >= ${min_missed}
