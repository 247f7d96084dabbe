-- The table without the ids named by DELETE requests with an all-digit path id.
SELECT customer_id::BIGINT AS customer_id, customer_name, reg_email, reg_mob, reg_status::INT AS reg_status
FROM customer_details c
WHERE NOT EXISTS (SELECT 1 FROM change_requests r
                  WHERE r.method = 'DELETE' AND regexp_full_match(r.path_id, '[0-9]+')
                    AND TRY_CAST(r.path_id AS HUGEINT) = c.customer_id)
