SELECT run_date, region, max(expected_day) AS expected_day, count(*) AS due,
       count(*) FILTER (WHERE sale_made = 'Yes') AS sold_on_day,
       count(*) FILTER (WHERE service_status = 'Service Completed In Last 6 Days') AS served_recently,
       count(*) FILTER (WHERE service_status = '6 Day Non Buy') AS non_buy,
       count(*) FILTER (WHERE survey_reason IS NOT NULL) AS explained,
       count(*) FILTER (WHERE survey_result = 'Missed Stop') AS missed
FROM w GROUP BY run_date, region
