SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, customer_id) AS INTEGER) AS rank, customer_id,
       count(*) AS lines, count(*) / (SELECT count(*) FROM invoices) AS share
FROM invoices WHERE customer_id IS NOT NULL GROUP BY customer_id
ORDER BY lines DESC, customer_id LIMIT ${k}
