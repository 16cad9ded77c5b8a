-- Worksheet parts for run days ${first} to ${last} at ${at} (weekdays only: ${weekdays_only}).
-- A single run time is the one-day range of its date.
WITH runs AS (
  SELECT run_date, run_date + TIME '${at}' AS run_ts,
         CAST(run_date - CAST(CASE dayofweek(run_date) WHEN 1 THEN 3 WHEN 0 THEN 2 ELSE 1 END AS INTEGER) AS TIMESTAMP) AS e,
         CAST(run_date AS TIMESTAMP) AS run_midnight,
         run_date + TIME '${at}' - INTERVAL ${lookback_days} DAY AS lookback_start
  FROM (SELECT CAST(d AS DATE) AS run_date
        FROM range(DATE '${first}', DATE '${last}' + INTERVAL 1 DAY, INTERVAL 1 DAY) t(d))
  WHERE NOT ${weekdays_only} OR dayofweek(run_date) BETWEEN 1 AND 5
),
cal AS (
  SELECT cal_date, line_no, day_name, phase_name, n_rows,
         CASE day_name WHEN 'Sunday' THEN 1 WHEN 'Monday' THEN 2 WHEN 'Tuesday' THEN 3 WHEN 'Wednesday' THEN 4
              WHEN 'Thursday' THEN 5 WHEN 'Friday' THEN 6 WHEN 'Saturday' THEN 7 END AS dow,
         CASE phase_name WHEN 'One' THEN 1 WHEN 'Two' THEN 2 WHEN 'Three' THEN 3 WHEN 'Four' THEN 4 END AS phase
  FROM (SELECT *, row_number() OVER (PARTITION BY cal_date ORDER BY line_no) AS rn,
               count(*) OVER (PARTITION BY cal_date) AS n_rows
        FROM phases)
  WHERE rn = 1
),
good_runs AS (
  SELECT runs.*, cal.phase, cal.dow, cal.line_no AS calendar_line_no
  FROM runs JOIN cal ON cal.cal_date = runs.e
  WHERE cal.phase IS NOT NULL AND cal.dow IS NOT NULL
),
reg AS (
  SELECT territory, line_no, region, district, territory_manager, n_rows FROM (
    SELECT *, row_number() OVER (PARTITION BY territory ORDER BY line_no) AS rn,
           count(*) OVER (PARTITION BY territory) AS n_rows
    FROM region_lookup WHERE territory IS NOT NULL
  ) WHERE rn = 1
),
due AS (
  SELECT d.*, reg.region, reg.district, reg.territory_manager FROM (
    SELECT s.*, g.run_date, g.e AS expected_day,
           row_number() OVER (PARTITION BY g.run_date, s.customer_id ORDER BY s.line_no) AS rn
    FROM stops s JOIN good_runs g ON s.phase = g.phase AND s.day_of_week = g.dow
  ) d LEFT JOIN reg ON d.territory = reg.territory
  WHERE d.rn = 1
),
matched AS (
  SELECT r.run_date, r.e AS expected_day, i.customer_id, count(*) AS invoice_lines,
         CASE WHEN i.customer_id IS NULL THEN NULL
              ELSE round_even(sum(coalesce(i.total_cases, 0)) * 100, 0) / 100 + 0.0 END AS net_sales
  FROM ${invoices} i JOIN runs r ON i.invoice_ts = r.e AND i.received_ts <= r.run_ts
  GROUP BY r.run_date, r.e, i.customer_id
),
recent AS (
  SELECT r.run_date, i.*
  FROM ${invoices} i JOIN runs r
    ON i.received_ts <= r.run_ts AND i.invoice_ts >= r.lookback_start AND i.invoice_ts <> r.run_midnight
),
last_sale AS (
  SELECT run_date, customer_id, invoice_ts AS last_sale_ts, total_cases AS last_sale_amount FROM (
    SELECT *, row_number() OVER (PARTITION BY run_date, customer_id
                                 ORDER BY invoice_ts DESC, invoice_no DESC, line_no DESC) AS rn
    FROM recent
    WHERE (total_cases IS NULL OR total_cases <> 0) AND customer_id IS NOT NULL
  ) WHERE rn = 1
),
survey AS (
  SELECT run_date, expected_day, customer_num, response_id,
         CASE WHEN reason IS NULL OR reason IN ('', 'N/A', 'n/a', 'NA', '<NA>', '#NA', '#N/A', '#N/A N/A',
              'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN')
              THEN NULL ELSE reason END AS reason
  FROM (
    SELECT s.*, r.run_date, r.e AS expected_day,
           row_number() OVER (PARTITION BY r.run_date, s.customer_num ORDER BY s.response_id) AS rn
    FROM ${surveys} s JOIN runs r ON s.completed_ts = r.e AND s.received_ts <= r.run_ts
  ) WHERE rn = 1
),
joined AS (
  SELECT due.*, matched.invoice_lines IS NOT NULL AS sold, matched.net_sales,
         last_sale.last_sale_ts, last_sale.last_sale_amount,
         survey.reason AS survey_reason, survey.response_id AS survey_response_id
  FROM due
  LEFT JOIN matched ON due.run_date = matched.run_date AND due.customer_id IS NOT DISTINCT FROM matched.customer_id
  LEFT JOIN last_sale ON due.run_date = last_sale.run_date AND due.customer_id = last_sale.customer_id
  LEFT JOIN survey ON due.run_date = survey.run_date AND due.customer_id IS NOT DISTINCT FROM survey.customer_num
),
labelled AS (
  SELECT *,
         CASE WHEN sold THEN 'Yes' ELSE 'No' END AS sale_made,
         coalesce(strftime(last_sale_ts, '%Y-%m-%d %H:%M:%S'), 'No Sale Last 6 Days') AS last_sale_date,
         CASE WHEN sold THEN 'Completed'
              WHEN last_sale_amount IS NOT NULL THEN 'Service Completed In Last 6 Days'
              ELSE '6 Day Non Buy' END AS service_status
  FROM joined
),
w AS (
  SELECT run_date, line_no, customer_id, customer_name, territory, route_code, phase, day_of_week, address,
         delivery_notes, region, district, territory_manager, expected_day,
         CASE WHEN sold THEN expected_day END AS invoice_on_expected_day,
         sale_made, net_sales,
         CASE WHEN net_sales IS NOT NULL AND net_sales <> 0 THEN 1 ELSE 0 END AS positive_sale,
         last_sale_date, last_sale_amount, service_status,
         coalesce(survey_reason,
                  CASE WHEN last_sale_date = 'No Sale Last 6 Days' AND service_status = '6 Day Non Buy' THEN 'Missed Stop'
                       WHEN service_status = 'Service Completed In Last 6 Days' THEN service_status
                       ELSE 'Completed' END) AS survey_result,
         survey_reason, survey_response_id, last_sale_ts
  FROM labelled
)
