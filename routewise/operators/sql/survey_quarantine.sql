WITH g AS (
  SELECT response_id, count(*) AS copies, any_value(customer_num) AS customer_num,
         any_value(completed_ts) AS completed_ts, any_value(reason) AS reason,
         bool_or(customer_num IS NULL) AS null_customer, bool_or(completed_ts IS NULL) AS null_ts,
         bool_or(reason IS NULL) AS null_reason
  FROM surveys GROUP BY response_id
), p AS (
  SELECT response_id, copies, list_sort(list_filter([
      CASE WHEN null_customer THEN 'null_customer' END,
      CASE WHEN null_ts THEN 'null_completed_ts' END,
      CASE WHEN completed_ts IS NOT NULL AND completed_ts <> date_trunc('day', completed_ts) THEN 'time_of_day' END,
      CASE WHEN null_reason OR reason IN ('', 'N/A', 'n/a', 'NA', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null',
                'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN 'missing_reason' END,
      CASE WHEN NOT null_reason AND reason NOT IN ('', 'N/A', 'n/a', 'NA', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null',
                'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN')
                AND reason NOT IN ('Store closed', 'Overstocked', 'Buyer unavailable', 'Refused delivery', 'Credit hold',
                'Access blocked', 'Out of business', 'Holiday closure', 'Wrong delivery window', 'Other') THEN 'unlisted_reason' END,
      CASE WHEN copies > 1 THEN 'repeated' END], lambda x: x IS NOT NULL)) AS problems
  FROM g
)
SELECT * FROM p WHERE len(problems) > 0
