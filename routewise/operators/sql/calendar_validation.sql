WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY cal_date ORDER BY line_no) AS rn,
         CASE day_name WHEN 'Sunday' THEN 1 WHEN 'Monday' THEN 2 WHEN 'Tuesday' THEN 3 WHEN 'Wednesday' THEN 4
              WHEN 'Thursday' THEN 5 WHEN 'Friday' THEN 6 WHEN 'Saturday' THEN 7 END AS dow,
         phase_name IN ('One', 'Two', 'Three', 'Four') AS phase_ok
  FROM phases
), span AS (SELECT min(cal_date) AS lo, max(cal_date) AS hi FROM phases)
SELECT cal_date, 'repeated_date' AS problem, line_no, day_name, phase_name FROM ranked WHERE rn > 1
UNION ALL
SELECT cal_date, 'bad_day_label', line_no, day_name, phase_name FROM ranked WHERE dow IS NULL
UNION ALL
SELECT cal_date, 'bad_phase_label', line_no, day_name, phase_name FROM ranked WHERE NOT phase_ok
UNION ALL
SELECT cal_date, 'label_mismatch', line_no, day_name, phase_name FROM ranked
WHERE dow IS NOT NULL AND dow <> dayofweek(cal_date) + 1
UNION ALL
SELECT CAST(d AS TIMESTAMP), 'missing_date', NULL, NULL, NULL
FROM span, range(span.lo, span.hi + INTERVAL 1 DAY, INTERVAL 1 DAY) t(d)
WHERE CAST(d AS TIMESTAMP) NOT IN (SELECT cal_date FROM phases)
