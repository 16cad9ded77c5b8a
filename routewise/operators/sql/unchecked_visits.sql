WITH cal AS (
  SELECT cal_date,
         CASE day_name WHEN 'Sunday' THEN 1 WHEN 'Monday' THEN 2 WHEN 'Tuesday' THEN 3 WHEN 'Wednesday' THEN 4
              WHEN 'Thursday' THEN 5 WHEN 'Friday' THEN 6 WHEN 'Saturday' THEN 7 END AS dow,
         CASE phase_name WHEN 'One' THEN 1 WHEN 'Two' THEN 2 WHEN 'Three' THEN 3 WHEN 'Four' THEN 4 END AS phase
  FROM phases QUALIFY row_number() OVER (PARTITION BY cal_date ORDER BY line_no) = 1
), weeks AS (
  SELECT date_trunc('week', cal_date) AS week, phase FROM cal WHERE phase IS NOT NULL GROUP BY 1, 2
  QUALIFY row_number() OVER (PARTITION BY date_trunc('week', cal_date) ORDER BY count(*) DESC, phase) = 1
), days AS (
  SELECT CAST(t.d AS DATE) AS visit_date, weeks.phase, dayofweek(t.d) + 1 AS dow, cal.phase AS cal_phase, cal.dow AS cal_dow
  FROM range(TIMESTAMP '${first}', TIMESTAMP '${last}' + INTERVAL 1 DAY, INTERVAL 1 DAY) t(d)
  JOIN weeks ON weeks.week = date_trunc('week', t.d) LEFT JOIN cal ON cal.cal_date = t.d
), planned AS (
  SELECT DISTINCT days.*, s.customer_id FROM days JOIN stops s ON s.phase = days.phase AND s.day_of_week = days.dow
  WHERE s.customer_id IS NOT NULL
)
SELECT visit_date, customer_id,
       CASE WHEN dow IN (1, 7) THEN 'weekend' WHEN cal_phase IS NULL OR cal_dow IS NULL THEN 'run_failed'
            ELSE 'wrong_slot' END AS cause,
       EXISTS (SELECT 1 FROM invoices i WHERE i.customer_id = p.customer_id AND CAST(i.invoice_ts AS DATE) = p.visit_date) AS invoiced
FROM planned p
WHERE dow IN (1, 7) OR NOT EXISTS (
  SELECT 1 FROM stops s WHERE s.customer_id = p.customer_id AND s.phase = p.cal_phase AND s.day_of_week = p.cal_dow
    AND p.cal_phase IS NOT NULL AND p.cal_dow IS NOT NULL)
