SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY line_no) AS rn,
         count(*) OVER (PARTITION BY customer_id) AS stop_rows
  FROM stops
) WHERE rn = 1
