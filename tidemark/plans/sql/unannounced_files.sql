-- Landed object versions no notice of the watched bucket names.
SELECT file_name, generation, count(DISTINCT line_no)::BIGINT AS lines
FROM landed_lines l
WHERE NOT EXISTS (SELECT 1 FROM file_arrivals a WHERE a.bucket = 'inbound-customers'
                  AND a.name = l.file_name AND a.generation = l.generation)
GROUP BY file_name, generation
