-- SHA-256 of each distinct (IDENTIFIER, EMAIL) key, parts written as N or V<length>:<text>.
SELECT IDENTIFIER, EMAIL,
  sha256(
    (CASE WHEN IDENTIFIER IS NULL THEN 'N' ELSE 'V' || length(CAST(IDENTIFIER AS VARCHAR)) || ':' || CAST(IDENTIFIER AS VARCHAR) END) ||
    (CASE WHEN EMAIL IS NULL THEN 'N' ELSE 'V' || length(EMAIL) || ':' || EMAIL END)
  ) AS fingerprint
FROM (SELECT DISTINCT IDENTIFIER, EMAIL FROM contact_loaded) k
