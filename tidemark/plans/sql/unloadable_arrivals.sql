-- Announced object versions with no landed line.
SELECT a.bucket, a.name, a.generation, CASE WHEN max(a.size_bytes) = 0 THEN 'empty' ELSE 'missing' END AS kind,
       max(a.size_bytes) AS size_bytes, count(DISTINCT a.event_id)::BIGINT AS notices
FROM file_arrivals a
WHERE NOT EXISTS (SELECT 1 FROM landed_lines l WHERE l.file_name = a.name AND l.generation = a.generation)
GROUP BY a.bucket, a.name, a.generation
