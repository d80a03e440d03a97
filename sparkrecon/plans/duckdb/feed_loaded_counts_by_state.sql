-- Row counts of feed and loaded layer per state value.
WITH s AS (SELECT state AS k, count(*) AS n FROM contact_feed GROUP BY 1),
t AS (SELECT STATE AS k, count(*) AS n FROM contact_loaded GROUP BY 1)
SELECT coalesce(s.k, t.k) AS state, coalesce(s.n, 0)::BIGINT AS source_count, coalesce(t.n, 0)::BIGINT AS target_count,
  (coalesce(s.n, 0) - coalesce(t.n, 0))::BIGINT AS failed_count,
  CASE WHEN coalesce(s.n, 0) = coalesce(t.n, 0) THEN 'PASS' ELSE 'FAIL' END AS status
FROM s FULL OUTER JOIN t ON s.k IS NOT DISTINCT FROM t.k
