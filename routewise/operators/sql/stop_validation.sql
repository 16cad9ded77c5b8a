WITH s AS (
  SELECT s.*,
         EXISTS (SELECT 1 FROM region_lookup r WHERE r.territory = s.territory) AS known,
         EXISTS (SELECT 1 FROM stops e WHERE e.line_no < s.line_no AND e.customer_id = s.customer_id
                 AND e.phase = s.phase AND e.day_of_week = s.day_of_week) AS repeated,
         EXISTS (SELECT 1 FROM stops e WHERE e.line_no < s.line_no AND e.customer_id = s.customer_id
                 AND e.territory IS NOT NULL AND s.territory IS NOT NULL AND e.territory <> s.territory) AS conflict
  FROM stops s
), p AS (
  SELECT line_no, customer_id, list_sort(list_filter([
      CASE WHEN customer_id IS NULL THEN 'null_customer' END,
      CASE WHEN territory IS NULL THEN 'null_territory' END,
      CASE WHEN phase IS NULL OR phase NOT BETWEEN 1 AND 4 THEN 'bad_phase' END,
      CASE WHEN day_of_week IS NULL OR day_of_week NOT BETWEEN 1 AND 7 THEN 'bad_day' END,
      CASE WHEN territory IS NOT NULL AND NOT known THEN 'unknown_territory' END,
      CASE WHEN repeated THEN 'repeated_slot' END,
      CASE WHEN conflict THEN 'territory_conflict' END], lambda x: x IS NOT NULL)) AS problems
  FROM s
)
SELECT * FROM p WHERE len(problems) > 0
