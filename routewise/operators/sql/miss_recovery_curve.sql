, cases AS (
  SELECT w.region, CAST(w.expected_day AS DATE) AS day, CAST(min(i.invoice_ts) AS DATE) AS back
  FROM w LEFT JOIN invoices i
    ON i.customer_id = w.customer_id AND i.invoice_ts > w.expected_day
   AND i.total_cases IS NOT NULL AND i.total_cases <> 0
  WHERE w.survey_result = 'Missed Stop' AND w.customer_id IS NOT NULL
  GROUP BY w.run_date, w.customer_id, w.region, w.expected_day
), lasting AS (
  SELECT region, coalesce(back <= DATE '${observed_until}', false) AS recovered,
         CASE WHEN back <= DATE '${observed_until}' THEN back - day ELSE DATE '${observed_until}' - day END AS days
  FROM cases
), steps AS (
  SELECT l.region, l.days, count(*) AS recovered,
         (SELECT count(*) FROM lasting o WHERE o.region IS NOT DISTINCT FROM l.region AND o.days >= l.days) AS at_risk
  FROM lasting l WHERE l.recovered GROUP BY l.region, l.days
)
SELECT region, CAST(days AS INTEGER) AS days, at_risk, recovered,
       product(1 - recovered / at_risk) OVER (PARTITION BY region ORDER BY days) AS still_out
FROM steps
