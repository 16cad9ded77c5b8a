WITH lines AS (SELECT DISTINCT ON (invoice_no, line_no) * FROM invoices),
codes AS (
  SELECT CAST(cal_date AS DATE) AS d,
         CASE day_name WHEN 'Sunday' THEN 1 WHEN 'Monday' THEN 2 WHEN 'Tuesday' THEN 3 WHEN 'Wednesday' THEN 4
              WHEN 'Thursday' THEN 5 WHEN 'Friday' THEN 6 WHEN 'Saturday' THEN 7 END AS dow,
         CASE phase_name WHEN 'One' THEN 1 WHEN 'Two' THEN 2 WHEN 'Three' THEN 3 WHEN 'Four' THEN 4 END AS phase
  FROM phases
  QUALIFY row_number() OVER (PARTITION BY cal_date ORDER BY line_no) = 1
), scheduled AS (
  SELECT DISTINCT s.customer_id, c.d FROM stops s
  JOIN codes c ON s.phase = c.phase AND s.day_of_week = c.dow
  WHERE c.phase IS NOT NULL AND c.dow IS NOT NULL AND s.customer_id IS NOT NULL
), span AS (SELECT CAST(min(cal_date) AS DATE) AS lo, CAST(max(cal_date) AS DATE) AS hi FROM phases)
SELECT l.customer_id, CAST(l.invoice_ts AS DATE) AS invoice_day, count(*) AS lines, sum(coalesce(l.total_cases, 0)) AS cases
FROM lines l, span
WHERE l.customer_id IS NOT NULL AND l.invoice_ts IS NOT NULL
  AND CAST(l.invoice_ts AS DATE) BETWEEN span.lo AND span.hi
  AND l.customer_id IN (SELECT customer_id FROM stops WHERE customer_id IS NOT NULL)
  AND NOT EXISTS (SELECT 1 FROM scheduled s WHERE s.customer_id = l.customer_id AND s.d = CAST(l.invoice_ts AS DATE))
GROUP BY 1, 2
