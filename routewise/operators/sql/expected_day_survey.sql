SELECT customer_num, expected_day, response_id, reason FROM survey
