WITH lines AS (SELECT DISTINCT ON (invoice_no, line_no) * FROM invoices)
SELECT CAST(invoice_ts AS DATE) AS invoice_day, count(*) AS lines,
       count(*) FILTER (WHERE received_ts > invoice_ts + INTERVAL (${late_days} * 24) HOUR) AS late_lines,
       max(epoch_us(received_ts) - epoch_us(invoice_ts)) / 3600000000.0 AS max_delay_hours
FROM lines WHERE invoice_ts IS NOT NULL GROUP BY 1
