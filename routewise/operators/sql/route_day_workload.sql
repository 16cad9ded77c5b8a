WITH codes AS (
  SELECT cal_date,
         CASE day_name WHEN 'Sunday' THEN 1 WHEN 'Monday' THEN 2 WHEN 'Tuesday' THEN 3 WHEN 'Wednesday' THEN 4
              WHEN 'Thursday' THEN 5 WHEN 'Friday' THEN 6 WHEN 'Saturday' THEN 7 END AS dow,
         CASE phase_name WHEN 'One' THEN 1 WHEN 'Two' THEN 2 WHEN 'Three' THEN 3 WHEN 'Four' THEN 4 END AS phase
  FROM phases
  QUALIFY row_number() OVER (PARTITION BY cal_date ORDER BY line_no) = 1
), due AS (
  SELECT c.cal_date, s.customer_id, s.territory,
         row_number() OVER (PARTITION BY c.cal_date, s.customer_id ORDER BY s.line_no) AS rn
  FROM codes c JOIN stops s ON s.phase = c.phase AND s.day_of_week = c.dow
  WHERE c.cal_date BETWEEN TIMESTAMP '${first}' AND TIMESTAMP '${last}'
)
SELECT cal_date, territory, count(*) AS due_customers FROM due WHERE rn = 1 GROUP BY cal_date, territory
