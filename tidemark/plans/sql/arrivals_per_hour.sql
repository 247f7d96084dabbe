-- Distinct notices, bytes and late first deliveries per UTC hour of object creation.
WITH n AS (SELECT event_id, min(time_created) AS time_created, min(size_bytes) AS size_bytes,
                  min(delivered_at) AS first_delivered_at FROM file_arrivals GROUP BY event_id)
SELECT timezone('UTC', date_trunc('hour', timezone('UTC', time_created))) AS hour,
       count(*)::BIGINT AS notices, sum(size_bytes)::BIGINT AS bytes,
       count(*) FILTER (WHERE epoch_us(first_delivered_at) - epoch_us(time_created) > 3600000000)::BIGINT AS late
FROM n GROUP BY ALL
