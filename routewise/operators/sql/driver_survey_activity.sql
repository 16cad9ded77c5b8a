WITH r AS (SELECT DISTINCT ON (response_id) * FROM surveys)
SELECT driver_code, CAST(date_trunc('week', received_ts) AS DATE) AS week, count(*) AS responses,
       count(DISTINCT customer_num) AS customers,
       count(*) FILTER (WHERE reason IS NULL OR reason IN ('', 'N/A', 'n/a', 'NA', '<NA>', '#NA', '#N/A', '#N/A N/A',
                        'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN')) AS missing_reason,
       count(*) FILTER (WHERE completed_ts IS NOT NULL AND received_ts > completed_ts + INTERVAL 24 HOUR) AS late
FROM r GROUP BY 1, 2
