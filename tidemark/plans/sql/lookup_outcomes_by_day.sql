-- Lookup outcomes per UTC day and route kind.
WITH byid AS (
  SELECT l.requested_at, 'by_id' AS route,
         CASE WHEN NOT coalesce(regexp_full_match(l.arg, '[+-]?[0-9]+')
                   AND TRY_CAST(l.arg AS HUGEINT) BETWEEN -2147483648 AND 2147483647, false) THEN 'invalid'
              WHEN EXISTS (SELECT 1 FROM customer_details c WHERE c.customer_id = TRY_CAST(l.arg AS HUGEINT))
              THEN 'found' ELSE 'not_found' END AS status
  FROM lookup_requests l WHERE l.route = '/getById/{id}'),
bymob AS (
  SELECT l.requested_at, 'by_mobile' AS route,
         CASE count(c.customer_id) WHEN 0 THEN 'not_found' WHEN 1 THEN 'found' ELSE 'ambiguous' END AS status
  FROM lookup_requests l LEFT JOIN customer_details c ON l.arg IS NOT DISTINCT FROM c.reg_mob
  WHERE l.route = '/customerDetailses/search/findByregMob'
  GROUP BY l.request_id, l.requested_at),
allr AS (SELECT * FROM byid UNION ALL SELECT * FROM bymob)
SELECT CAST(timezone('UTC', requested_at) AS DATE) AS day, route, count(*)::BIGINT AS requests,
       count(*) FILTER (WHERE status = 'found')::BIGINT AS found,
       count(*) FILTER (WHERE status = 'not_found')::BIGINT AS not_found,
       count(*) FILTER (WHERE status = 'ambiguous')::BIGINT AS ambiguous,
       count(*) FILTER (WHERE status = 'invalid')::BIGINT AS invalid
FROM allr GROUP BY ALL
