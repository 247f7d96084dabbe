-- Phone lookups: exact text match, a null argument matching null phones.
WITH req AS (SELECT request_id, arg FROM lookup_requests
             WHERE route = '/customerDetailses/search/findByregMob'),
m AS (SELECT r.request_id, count(c.customer_id) AS matches, min(c.customer_id) AS cid
      FROM req r LEFT JOIN customer_details c ON r.arg IS NOT DISTINCT FROM c.reg_mob
      GROUP BY r.request_id)
SELECT m.request_id,
       CASE WHEN m.matches = 0 THEN 'not_found' WHEN m.matches = 1 THEN 'found' ELSE 'ambiguous' END AS status,
       m.matches::BIGINT AS matches, c.customer_id::BIGINT AS customer_id, c.customer_name, c.reg_email,
       c.reg_mob, c.reg_status::INT AS reg_status
FROM m LEFT JOIN customer_details c ON m.matches = 1 AND c.customer_id = m.cid
