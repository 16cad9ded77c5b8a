SELECT customer_id, last_sale_ts, strftime(last_sale_ts, '%Y-%m-%d %H:%M:%S') AS last_sale_date, last_sale_amount
FROM last_sale
