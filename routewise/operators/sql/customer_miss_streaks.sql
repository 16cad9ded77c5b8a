, ordered AS (
  SELECT customer_id, expected_day, survey_result = 'Missed Stop' AS missed,
         row_number() OVER (PARTITION BY customer_id ORDER BY expected_day) AS pos,
         count(*) OVER (PARTITION BY customer_id) AS n
  FROM w
), islands AS (
  SELECT customer_id, pos - row_number() OVER (PARTITION BY customer_id ORDER BY expected_day) AS island,
         expected_day, pos, n
  FROM ordered WHERE missed
), spans AS (
  SELECT customer_id, island, count(*) AS len, min(expected_day) AS s, max(expected_day) AS e,
         max(pos) = max(n) AS at_end
  FROM islands GROUP BY customer_id, island
)
SELECT customer_id, CAST(max(len) AS INTEGER) AS longest_streak,
       arg_min(s, (-len, s)) AS streak_start, arg_min(e, (-len, s)) AS streak_end,
       CAST(coalesce(sum(len) FILTER (WHERE at_end), 0) AS INTEGER) AS current_streak
FROM spans GROUP BY customer_id
