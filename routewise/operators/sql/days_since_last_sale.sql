SELECT customer_id, expected_day, last_sale_ts,
       CAST(date_diff('day', CAST(last_sale_ts AS DATE), CAST(expected_day AS DATE)) AS INTEGER) AS days_before
FROM w
