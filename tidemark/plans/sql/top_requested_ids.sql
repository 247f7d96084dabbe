-- The ten most requested valid ids, ties broken by the smaller id.
WITH v AS (SELECT TRY_CAST(arg AS HUGEINT) AS id FROM lookup_requests
           WHERE route = '/getById/{id}' AND regexp_full_match(arg, '[+-]?[0-9]+')
             AND TRY_CAST(arg AS HUGEINT) BETWEEN -2147483648 AND 2147483647),
c AS (SELECT id::BIGINT AS customer_id, count(*)::BIGINT AS requests FROM v GROUP BY id)
SELECT (row_number() OVER (ORDER BY requests DESC, customer_id ASC))::INT AS rank, customer_id, requests
FROM c ORDER BY requests DESC, customer_id LIMIT 10
