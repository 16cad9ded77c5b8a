SELECT service_status, survey_result, count(*) AS customers, count(*) / sum(count(*)) OVER () AS share
FROM w GROUP BY service_status, survey_result
