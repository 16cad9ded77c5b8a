, slots AS (
  SELECT phase, dow, min(CAST(cal_date AS DATE)) AS day FROM cal, runs
  WHERE phase IS NOT NULL AND dow IS NOT NULL AND CAST(cal_date AS DATE) >= run_date GROUP BY phase, dow
), next_visits AS (
  SELECT s.customer_id, min(slots.day) AS next_visit
  FROM stops s JOIN slots ON s.phase = slots.phase AND s.day_of_week = slots.dow GROUP BY s.customer_id
), sale_days AS (
  SELECT customer_id, CAST(invoice_ts AS DATE) AS day, sum(coalesce(total_cases, 0)) AS cases
  FROM (SELECT DISTINCT ON (invoice_no, line_no) * FROM invoices), runs
  WHERE received_ts <= run_ts AND invoice_ts < run_midnight GROUP BY ALL HAVING cases > 0
), usual AS (
  SELECT customer_id, count(*) AS sale_days, avg(cases) AS mean_cases, max(day) AS last_sale_day FROM sale_days GROUP BY customer_id
)
SELECT w.customer_id, w.customer_name, w.territory, w.region, w.expected_day, n.next_visit,
       n.next_visit - w.run_date AS days_to_next_visit, coalesce(u.sale_days, 0) AS sale_days, u.mean_cases, u.last_sale_day
FROM w LEFT JOIN next_visits n ON n.customer_id = w.customer_id LEFT JOIN usual u ON u.customer_id = w.customer_id
WHERE w.survey_result = 'Missed Stop'
