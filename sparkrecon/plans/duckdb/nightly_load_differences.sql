-- Per load run: rows landed the day before, rows loaded, and the bag difference of identifiers.
WITH sides AS (
    SELECT strftime(CAST(landed_at AS DATE) + 1, '%Y%m%d') AS run_date,
           CASE WHEN regexp_full_match(trim(identifier, ' '), '[0-9]{1,10}')
                THEN CAST(trim(identifier, ' ') AS BIGINT) END AS id,
           1 AS landed, 0 AS loaded
    FROM contact_feed WHERE identifier IS NOT NULL
    UNION ALL
    SELECT substr(BATCH_DATE, 1, 8), CAST(IDENTIFIER AS BIGINT), 0, 1 FROM contact_loaded
), per_id AS (
    SELECT run_date, id, sum(landed) AS s, sum(loaded) AS t FROM sides GROUP BY run_date, id
)
SELECT run_date, CAST(sum(s) AS BIGINT) AS landed_rows, CAST(sum(t) AS BIGINT) AS loaded_rows,
       CAST(sum(greatest(s - t, 0)) AS BIGINT) AS missing_rows,
       CAST(sum(greatest(t - s, 0)) AS BIGINT) AS surplus_rows,
       CASE WHEN sum(abs(s - t)) = 0 THEN 'PASS' ELSE 'FAIL' END AS status
FROM per_id GROUP BY run_date
