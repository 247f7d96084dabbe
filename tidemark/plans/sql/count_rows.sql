-- Table total and the page count of every listing request.
WITH t AS (SELECT count(*)::BIGINT AS total FROM customer_details),
p AS (SELECT request_id, coalesce(page, 0) AS page, coalesce(size, 20) AS size FROM listing_requests)
SELECT request_id, page::INT AS page, size::INT AS size,
       (size >= 1 AND size <= 1000 AND page >= 0) AS valid, total,
       CASE WHEN size >= 1 AND size <= 1000 AND page >= 0 THEN CAST(ceil(total / size) AS BIGINT) END AS total_pages
FROM p, t
