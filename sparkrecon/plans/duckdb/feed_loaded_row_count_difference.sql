-- Row counts of feed and loaded layer and their signed difference.
SELECT s.n AS source_count, t.n AS target_count, (s.n - t.n)::BIGINT AS failed_count,
  CASE WHEN s.n = t.n THEN 'PASS' ELSE 'FAIL' END AS status
FROM (SELECT count(*)::BIGINT AS n FROM contact_feed) s, (SELECT count(*)::BIGINT AS n FROM contact_loaded) t
