-- Identifier occurrences of the feed beyond those of the loaded layer (bag difference).
WITH s AS (SELECT identifier AS k, count(*) AS n FROM contact_feed GROUP BY 1),
t AS (SELECT CAST(IDENTIFIER AS VARCHAR) AS k, count(*) AS n FROM contact_loaded GROUP BY 1),
j AS (SELECT coalesce(s.k, t.k) AS identifier, coalesce(s.n, 0) AS ns, coalesce(t.n, 0) AS nt
      FROM s FULL OUTER JOIN t ON s.k IS NOT DISTINCT FROM t.k)
SELECT identifier, (ns - nt)::BIGINT AS surplus FROM j WHERE ns > nt
