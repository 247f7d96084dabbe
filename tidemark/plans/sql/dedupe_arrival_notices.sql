-- One row per notice with its first delivery and its number of deliveries.
SELECT event_id, min(bucket) AS bucket, min(name) AS name, min(generation) AS generation,
       min(size_bytes) AS size_bytes, min(content_type) AS content_type, min(time_created) AS time_created,
       min(delivered_at) AS first_delivered_at, count(*)::BIGINT AS deliveries
FROM file_arrivals GROUP BY event_id
