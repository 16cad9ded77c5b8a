SELECT customer_id, expected_day, invoice_lines, net_sales,
       CASE WHEN net_sales IS NOT NULL AND net_sales <> 0 THEN 1 ELSE 0 END AS positive_sale
FROM matched
