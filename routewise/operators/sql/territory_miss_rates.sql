SELECT territory, max(region) AS region, count(*) AS due_visits,
       count(*) FILTER (WHERE survey_result = 'Missed Stop') AS missed,
       count(*) FILTER (WHERE survey_reason IS NOT NULL) AS explained,
       count(*) FILTER (WHERE survey_result = 'Missed Stop') / count(*) AS miss_rate
FROM w GROUP BY territory
