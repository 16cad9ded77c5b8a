-- Compares the worksheet as known at run time with the one had every row arrived on time.
SELECT k.run_date, k.customer_id, k.service_status AS known_service_status, f.service_status AS final_service_status,
       k.survey_result AS known_survey_result, f.survey_result AS final_survey_result
FROM (${known} SELECT * FROM w) k
JOIN (${final} SELECT * FROM w) f
  ON k.run_date = f.run_date AND k.customer_id IS NOT DISTINCT FROM f.customer_id
WHERE k.sale_made IS DISTINCT FROM f.sale_made OR k.net_sales IS DISTINCT FROM f.net_sales
   OR k.last_sale_date IS DISTINCT FROM f.last_sale_date OR k.last_sale_amount IS DISTINCT FROM f.last_sale_amount
   OR k.service_status IS DISTINCT FROM f.service_status OR k.survey_result IS DISTINCT FROM f.survey_result
