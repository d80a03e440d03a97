-- Valid contact documents flattened to one row per person, phone and household tag.
WITH d AS (
  SELECT doc_id, received_at, source, json_transform(body, '{"people":[{"firstName":"VARCHAR","lastName":"VARCHAR","middle":"VARCHAR","age":"BIGINT","gender":"VARCHAR","college":"VARCHAR","number":"VARCHAR","address":{"street":"VARCHAR","city":"VARCHAR","state":"VARCHAR","zip":"VARCHAR"},"phones":["VARCHAR"]}],"household":{"id":"BIGINT","tags":["VARCHAR"]}}') AS j
  FROM profile_docs
  WHERE json_valid(body) AND json_type(body) = 'OBJECT'
), p AS (
  SELECT doc_id, received_at, source, unnest(CASE WHEN j.people IS NULL OR len(j.people) = 0 THEN [NULL] ELSE j.people END) AS p, j.household AS h FROM d
), ph AS (
  SELECT *, unnest(CASE WHEN p.phones IS NULL OR len(p.phones) = 0 THEN [NULL] ELSE p.phones END) AS phone FROM p
), tg AS (
  SELECT *, unnest(CASE WHEN h.tags IS NULL OR len(h.tags) = 0 THEN [NULL] ELSE h.tags END) AS tag FROM ph
)
SELECT doc_id, received_at, source,
  p.firstName AS firstName, p.lastName AS lastName, p.middle AS middle, p.age AS age, p.gender AS gender,
  p.college AS college, p.number AS number,
  p.address.street AS street, p.address.city AS city, p.address.state AS state, p.address.zip AS zip,
  phone AS phones, h.id AS id, tag AS tags
FROM tg
