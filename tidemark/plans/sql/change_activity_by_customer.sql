-- Per targeted id: distinct requests by method, first and last arrival.
WITH r AS (SELECT DISTINCT ON (seq) * FROM change_requests),
t AS (
  SELECT method, received_at,
         CASE WHEN method IN ('PUT', 'PATCH', 'DELETE') AND regexp_full_match(path_id, '[0-9]+')
              THEN TRY_CAST(path_id AS HUGEINT)
              WHEN method = 'POST' AND route = '/insert' AND json_valid(body)
               AND json_type(body) = 'OBJECT'
               AND regexp_full_match(json_extract_string(body, '$.customerId'), '[+-]?[0-9]+')
               AND TRY_CAST(json_extract_string(body, '$.customerId') AS HUGEINT) BETWEEN -2147483648 AND 2147483647
              THEN TRY_CAST(json_extract_string(body, '$.customerId') AS HUGEINT) END AS id
  FROM r)
SELECT id::BIGINT AS customer_id,
       count(*) FILTER (WHERE method = 'POST')::BIGINT AS saves,
       count(*) FILTER (WHERE method = 'PUT')::BIGINT AS puts,
       count(*) FILTER (WHERE method = 'PATCH')::BIGINT AS patches,
       count(*) FILTER (WHERE method = 'DELETE')::BIGINT AS deletes,
       min(received_at) AS first_at, max(received_at) AS last_at
FROM t WHERE id IS NOT NULL GROUP BY id
