, missed AS (
  SELECT w.run_date, w.customer_id, w.expected_day, r.run_ts
  FROM w JOIN runs r ON w.run_date = r.run_date WHERE w.survey_result = 'Missed Stop'
), attributed AS (
  SELECT m.run_date, m.customer_id, m.expected_day,
         arg_max(s.driver_code, (s.completed_ts, s.response_id)) AS driver_code
  FROM missed m LEFT JOIN surveys s
    ON s.customer_num = m.customer_id AND s.driver_code IS NOT NULL
   AND s.received_ts <= m.run_ts AND s.completed_ts <= m.run_ts
  GROUP BY m.run_date, m.customer_id, m.expected_day
)
SELECT driver_code, CAST(date_trunc('week', expected_day) AS DATE) AS week, count(*) AS missed,
       count(DISTINCT customer_id) + max(CASE WHEN customer_id IS NULL THEN 1 ELSE 0 END) AS customers
FROM attributed GROUP BY ALL
