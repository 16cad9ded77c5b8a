SELECT cal_date, phase, day_of_week, phase IS NOT NULL AND day_of_week IS NOT NULL AS valid,
       coalesce(day_name = dayname(cal_date), false) AS label_matches_date, line_no AS calendar_line_no, rows
FROM (
  SELECT cal_date, line_no, day_name, count(*) OVER (PARTITION BY cal_date) AS rows,
         CASE day_name WHEN 'Sunday' THEN 1 WHEN 'Monday' THEN 2 WHEN 'Tuesday' THEN 3 WHEN 'Wednesday' THEN 4
              WHEN 'Thursday' THEN 5 WHEN 'Friday' THEN 6 WHEN 'Saturday' THEN 7 END AS day_of_week,
         CASE phase_name WHEN 'One' THEN 1 WHEN 'Two' THEN 2 WHEN 'Three' THEN 3 WHEN 'Four' THEN 4 END AS phase
  FROM phases
  QUALIFY row_number() OVER (PARTITION BY cal_date ORDER BY line_no) = 1
)
