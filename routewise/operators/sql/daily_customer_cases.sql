WITH lines AS (SELECT DISTINCT ON (invoice_no, line_no) * FROM invoices)
SELECT customer_id, CAST(invoice_ts AS DATE) AS invoice_day, count(DISTINCT invoice_no) AS invoices, count(*) AS lines,
       sum(coalesce(total_cases, 0)) AS cases, sum(coalesce(net_amount, 0)) AS amount,
       count(*) FILTER (WHERE total_cases IS NULL) AS null_quantity_lines
FROM lines WHERE customer_id IS NOT NULL AND invoice_ts IS NOT NULL GROUP BY 1, 2
