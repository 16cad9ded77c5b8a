SELECT route_code, day_of_week, count(*) AS due_visits, count(DISTINCT customer_id) AS customers,
       count(*) FILTER (WHERE sale_made = 'Yes') AS sold_on_day,
       count(*) FILTER (WHERE survey_result = 'Missed Stop') AS missed,
       count(*) FILTER (WHERE survey_reason IS NOT NULL) AS explained,
       (count(*) - count(*) FILTER (WHERE survey_result = 'Missed Stop')) / count(*) AS completion_rate
FROM w GROUP BY route_code, day_of_week
