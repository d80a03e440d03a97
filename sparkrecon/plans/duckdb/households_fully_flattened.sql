-- Household records flattened to scalars: members x member tags x notes per household.
WITH m AS (
  SELECT household_id, updated_at, address, unnest(CASE WHEN members IS NULL OR len(members) = 0 THEN [NULL] ELSE members END) AS m, notes FROM household_records
), t AS (
  SELECT *, unnest(CASE WHEN m.tags IS NULL OR len(m.tags) = 0 THEN [NULL] ELSE m.tags END) AS tag FROM m
), n AS (
  SELECT *, unnest(CASE WHEN notes IS NULL OR len(notes) = 0 THEN [NULL] ELSE notes END) AS note FROM t
)
SELECT household_id, updated_at,
  address.street AS street, address.city AS city, address.state AS state, address.zipcode AS zipcode,
  m.member_id AS member_id, m.first_name AS first_name, m.last_name AS last_name, m.age AS age,
  m.contact.email AS email, m.contact.phone AS phone, tag AS tags, note AS notes
FROM n
