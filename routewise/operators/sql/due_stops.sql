SELECT line_no, customer_id, customer_name, territory, route_code, phase, day_of_week, address, delivery_notes,
       region, district, territory_manager, expected_day
FROM due
