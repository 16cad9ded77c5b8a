SELECT invoice_no, line_no, customer_id, invoice_ts, total_cases, net_amount, product_code, received_ts FROM recent
