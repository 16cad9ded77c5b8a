WITH g AS (
  SELECT invoice_no, line_no, count(*) AS copies, any_value(customer_id) AS customer_id,
         any_value(invoice_ts) AS invoice_ts, any_value(total_cases) AS total_cases, any_value(received_ts) AS received_ts,
         bool_or(customer_id IS NULL) AS null_customer, bool_or(invoice_ts IS NULL) AS null_ts,
         bool_or(total_cases IS NULL) AS null_qty
  FROM invoices GROUP BY invoice_no, line_no
), p AS (
  SELECT invoice_no, line_no, copies, list_sort(list_filter([
      CASE WHEN null_customer THEN 'null_customer' END,
      CASE WHEN null_ts THEN 'null_invoice_ts' END,
      CASE WHEN null_qty THEN 'null_quantity' END,
      CASE WHEN invoice_ts IS NOT NULL AND invoice_ts <> date_trunc('day', invoice_ts) THEN 'time_of_day' END,
      CASE WHEN invoice_ts > received_ts THEN 'after_receipt' END,
      CASE WHEN copies > 1 THEN 'repeated' END], lambda x: x IS NOT NULL)) AS problems
  FROM g
)
SELECT * FROM p WHERE len(problems) > 0
