-- Per contact document: whether the body is one JSON object, and its people count.
SELECT doc_id,
  CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END AS valid,
  CASE WHEN json_valid(body) THEN
    CASE WHEN json_type(body, '$.people') = 'ARRAY' THEN json_array_length(body, '$.people') END
  END::INTEGER AS people_count
FROM profile_docs
