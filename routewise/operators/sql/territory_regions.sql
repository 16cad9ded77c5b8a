SELECT territory, line_no, region, district, territory_manager, count(*) OVER (PARTITION BY territory) AS rows
FROM region_lookup WHERE territory IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY territory ORDER BY line_no) = 1
