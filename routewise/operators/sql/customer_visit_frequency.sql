WITH slots AS (
  SELECT DISTINCT customer_id, phase, day_of_week FROM stops
  WHERE customer_id IS NOT NULL AND phase BETWEEN 1 AND 4 AND day_of_week BETWEEN 1 AND 7
), weekly AS (
  SELECT customer_id, bool_or(n = 4) AS weekly FROM (
    SELECT customer_id, day_of_week, count(*) AS n FROM slots GROUP BY 1, 2
  ) GROUP BY 1
)
SELECT s.customer_id, CAST(count(*) AS INTEGER) AS slots,
       list_sort(list_distinct(list(s.day_of_week))) AS weekdays,
       list_sort(list_distinct(list(s.phase))) AS phases, any_value(w.weekly) AS weekly
FROM slots s JOIN weekly w USING (customer_id) GROUP BY s.customer_id
