-- Id lookups: a valid argument is an optionally signed run of ASCII digits within 32 bits.
WITH req AS (
  SELECT request_id, arg,
         coalesce(regexp_full_match(arg, '[+-]?[0-9]+')
                  AND TRY_CAST(arg AS HUGEINT) BETWEEN -2147483648 AND 2147483647, false) AS valid
  FROM lookup_requests WHERE route = '/getById/{id}')
SELECT r.request_id, r.valid, c.customer_id IS NOT NULL AS found,
       c.customer_id::BIGINT AS customer_id, c.customer_name, c.reg_email, c.reg_mob, c.reg_status::INT AS reg_status
FROM req r LEFT JOIN customer_details c ON r.valid AND c.customer_id = TRY_CAST(r.arg AS HUGEINT)
