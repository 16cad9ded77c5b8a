WITH lines AS (SELECT DISTINCT ON (invoice_no, line_no) * FROM invoices)
SELECT customer_id, count(*) AS lines, count(DISTINCT invoice_no) AS invoices, min(invoice_ts) AS first_invoice_ts,
       max(invoice_ts) AS last_invoice_ts, sum(coalesce(total_cases, 0)) AS cases
FROM lines
WHERE customer_id IS NOT NULL
  AND customer_id NOT IN (SELECT customer_id FROM stops WHERE customer_id IS NOT NULL)
GROUP BY customer_id
