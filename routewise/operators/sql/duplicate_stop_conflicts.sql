SELECT customer_id, phase, day_of_week, count(*) AS rows, min(line_no) AS first_line_no,
       coalesce(list_sort(list_distinct(list(territory))), []) AS territories,
       len(list_distinct(list(territory))) > 1 AS conflicting
FROM stops
WHERE customer_id IS NOT NULL AND phase IS NOT NULL AND day_of_week IS NOT NULL
GROUP BY customer_id, phase, day_of_week HAVING count(*) > 1
