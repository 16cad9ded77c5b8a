WITH unmatched AS (
  SELECT territory, count(*) AS stop_rows, count(DISTINCT customer_id) AS customers FROM stops
  WHERE territory IS NOT NULL AND territory NOT IN (SELECT territory FROM region_lookup WHERE territory IS NOT NULL)
  GROUP BY territory
), keys AS (
  SELECT upper(regexp_replace(territory, '^\s+|\s+$', '', 'g')) AS k, territory AS suggestion FROM region_lookup
  WHERE territory IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY upper(regexp_replace(territory, '^\s+|\s+$', '', 'g')) ORDER BY line_no) = 1
)
SELECT u.territory, u.stop_rows, u.customers, keys.suggestion
FROM unmatched u LEFT JOIN keys ON upper(regexp_replace(u.territory, '^\s+|\s+$', '', 'g')) = keys.k
