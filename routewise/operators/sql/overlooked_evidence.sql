, seen AS (
  SELECT w.run_date, w.customer_id, w.survey_result, w.sale_made, w.survey_reason, w.expected_day, r.run_ts
  FROM w JOIN runs r ON w.run_date = r.run_date WHERE w.customer_id IS NOT NULL
), lines AS (
  SELECT s.run_date, s.customer_id, count(DISTINCT (i.invoice_no, i.line_no)) AS n
  FROM seen s JOIN invoices i ON i.customer_id = s.customer_id AND i.received_ts <= s.run_ts
   AND CAST(i.invoice_ts AS DATE) = CAST(s.expected_day AS DATE)
  WHERE s.sale_made = 'No' GROUP BY s.run_date, s.customer_id
), reasons AS (
  SELECT s.run_date, s.customer_id, arg_min(v.reason, v.response_id) AS reason
  FROM seen s JOIN surveys v ON v.customer_num = s.customer_id AND v.received_ts <= s.run_ts
   AND CAST(v.completed_ts AS DATE) = CAST(s.expected_day AS DATE)
  WHERE s.survey_reason IS NULL AND v.reason NOT IN ('', 'N/A', 'n/a', 'NA', '<NA>', '#NA', '#N/A', '#N/A N/A',
        'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN')
  GROUP BY s.run_date, s.customer_id
)
SELECT s.run_date, s.customer_id, s.survey_result, coalesce(l.n, 0) AS overlooked_lines, r.reason AS overlooked_reason
FROM seen s
LEFT JOIN lines l ON l.run_date = s.run_date AND l.customer_id = s.customer_id
LEFT JOIN reasons r ON r.run_date = s.run_date AND r.customer_id = s.customer_id
WHERE l.n > 0 OR r.reason IS NOT NULL
