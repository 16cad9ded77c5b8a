WITH lines AS (SELECT DISTINCT ON (invoice_no, line_no) * FROM invoices)
SELECT customer_id, CAST(invoice_ts AS DATE) AS invoice_day, count(*) AS lines,
       count(*) FILTER (WHERE total_cases = 0) AS zero_lines, count(*) FILTER (WHERE total_cases IS NULL) AS null_lines,
       coalesce(sum(total_cases) FILTER (WHERE total_cases < 0), 0) AS returned_cases
FROM lines WHERE customer_id IS NOT NULL AND invoice_ts IS NOT NULL GROUP BY 1, 2
HAVING sum(coalesce(total_cases, 0)) = 0
