-- Per landing date: rows landed and rows kept by the identifier rule.
SELECT landed_at::DATE AS landing_date, count(*)::BIGINT AS rows_landed,
  count(*) FILTER (WHERE identifier IS NOT NULL AND trim(identifier, ' ') <> '')::BIGINT AS rows_loaded
FROM contact_feed GROUP BY 1
