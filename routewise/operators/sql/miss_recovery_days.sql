, missed AS (SELECT run_date, customer_id, expected_day FROM w WHERE survey_result = 'Missed Stop')
SELECT m.run_date, m.customer_id, m.expected_day, min(i.invoice_ts) AS recovery_ts,
       CAST(date_diff('day', CAST(m.expected_day AS DATE), CAST(min(i.invoice_ts) AS DATE)) AS INTEGER) AS days_to_recovery
FROM missed m LEFT JOIN invoices i
  ON i.customer_id = m.customer_id AND i.invoice_ts > m.expected_day
 AND i.total_cases IS NOT NULL AND i.total_cases <> 0
GROUP BY m.run_date, m.customer_id, m.expected_day
