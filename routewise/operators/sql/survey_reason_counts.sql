WITH r AS (
  SELECT DISTINCT ON (response_id) response_id, customer_num, completed_ts,
         regexp_replace(regexp_replace(reason, '[\s\pZ\x{85}\x{0B}]+', ' ', 'g'), '^ | $', '', 'g') AS t
  FROM surveys
)
SELECT CAST(date_trunc('week', completed_ts) AS DATE) AS week,
       CASE WHEN t IS NULL OR t IN ('', 'N/A', 'n/a', 'NA', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None',
                 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL
            ELSE lower(t) END AS reason_key,
       count(*) AS responses, count(DISTINCT customer_num) AS customers
FROM r WHERE completed_ts IS NOT NULL GROUP BY 1, 2
