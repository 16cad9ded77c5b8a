SELECT customer_id, line_no, territory, region, route_code, expected_day FROM w WHERE sale_made = 'No'
