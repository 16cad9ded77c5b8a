SELECT DISTINCT ON (response_id) response_id, customer_num, completed_ts, reason, driver_code, received_ts
FROM surveys
WHERE customer_num IS NULL OR customer_num NOT IN (SELECT customer_id FROM stops WHERE customer_id IS NOT NULL)
