-- Names with two or more versions, and lines the latest shares with the one before.
WITH d AS (SELECT DISTINCT ON (file_name, generation, line_no) file_name, generation, line_no, value
           FROM landed_lines),
v AS (SELECT file_name, generation, count(*) AS lines,
             row_number() OVER (PARTITION BY file_name ORDER BY generation DESC) AS rk,
             count(*) OVER (PARTITION BY file_name) AS versions
      FROM d GROUP BY file_name, generation),
latest AS (SELECT * FROM v WHERE rk = 1 AND versions >= 2),
prev AS (SELECT file_name, generation FROM v WHERE rk = 2)
SELECT l.file_name, l.versions::BIGINT AS versions, l.generation AS latest, l.lines::BIGINT AS lines_latest,
       (SELECT count(*) FROM d a JOIN d b ON a.file_name = b.file_name AND a.line_no = b.line_no
        WHERE a.file_name = l.file_name AND a.generation = l.generation AND b.generation = p.generation
          AND a.value = b.value)::BIGINT AS same_lines
FROM latest l JOIN prev p ON p.file_name = l.file_name
