, billed AS (
  SELECT w.run_date, w.route_code, w.expected_day, w.survey_result,
         EXISTS (SELECT 1 FROM invoices i WHERE i.customer_id = w.customer_id
                 AND CAST(i.invoice_ts AS DATE) = CAST(w.expected_day AS DATE) AND i.received_ts <= r.run_ts) AS in_time,
         EXISTS (SELECT 1 FROM invoices i WHERE i.customer_id = w.customer_id
                 AND CAST(i.invoice_ts AS DATE) = CAST(w.expected_day AS DATE) AND i.received_ts > r.run_ts) AS late
  FROM w JOIN runs r ON w.run_date = r.run_date
  WHERE w.customer_id IS NOT NULL AND w.route_code IS NOT NULL
)
SELECT run_date, route_code, expected_day, count(*) AS due,
       count(*) FILTER (WHERE survey_result = 'Missed Stop') AS missed, count(*) FILTER (WHERE late) AS billed_late
FROM billed GROUP BY run_date, route_code, expected_day
HAVING count(*) >= ${min_due} AND count(*) FILTER (WHERE in_time) = 0
