WITH lines AS (SELECT DISTINCT ON (invoice_no, line_no) * FROM invoices)
SELECT customer_id, CAST(invoice_ts AS DATE) AS invoice_day, count(*) AS lines,
       sum(coalesce(total_cases, 0)) AS net_cases, sum(coalesce(net_amount, 0)) AS net_amount
FROM lines WHERE customer_id IS NOT NULL AND invoice_ts IS NOT NULL GROUP BY 1, 2
HAVING sum(coalesce(total_cases, 0)) < 0
