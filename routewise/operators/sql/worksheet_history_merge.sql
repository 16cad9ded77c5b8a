SELECT run_date, customer_id, service_status, survey_result, sale_made, net_sales, last_sale_date, region FROM w
