SELECT customer_id, customer_name, territory, region, route_code, address, delivery_notes, expected_day
FROM w WHERE survey_result = 'Missed Stop'
