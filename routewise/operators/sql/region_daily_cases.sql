WITH lines AS (SELECT DISTINCT ON (invoice_no, line_no) * FROM invoices),
first_stop AS (
  SELECT customer_id, territory FROM stops WHERE customer_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY line_no) = 1
), reg AS (
  SELECT territory, region FROM region_lookup
  QUALIFY row_number() OVER (PARTITION BY territory ORDER BY line_no) = 1
), cust AS (SELECT f.customer_id, reg.region FROM first_stop f LEFT JOIN reg ON f.territory = reg.territory)
SELECT cust.region, CAST(l.invoice_ts AS DATE) AS invoice_day, count(DISTINCT l.customer_id) AS customers,
       count(*) AS lines, sum(coalesce(l.total_cases, 0)) AS cases
FROM lines l LEFT JOIN cust ON l.customer_id = cust.customer_id
WHERE l.invoice_ts IS NOT NULL GROUP BY 1, 2
