SELECT region, CAST(date_trunc('week', expected_day) AS DATE) AS week, count(*) AS due,
       count(*) FILTER (WHERE sale_made = 'Yes') AS sold_on_day,
       count(*) FILTER (WHERE service_status = 'Service Completed In Last 6 Days') AS served_recently,
       count(*) FILTER (WHERE survey_result = 'Missed Stop') AS missed,
       count(*) FILTER (WHERE survey_reason IS NOT NULL) AS explained,
       (count(*) - count(*) FILTER (WHERE survey_result = 'Missed Stop')) / count(*) AS completion_rate
FROM w GROUP BY 1, 2
