-- Requests received before some request with a smaller seq.
WITH r AS (SELECT DISTINCT ON (seq) seq, received_at FROM change_requests),
m AS (SELECT seq, received_at,
             max(received_at) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS ahead
      FROM r)
SELECT seq, received_at,
       CAST(floor((epoch_us(ahead) - epoch_us(received_at)) / 1000000) AS BIGINT) AS behind_seconds
FROM m WHERE ahead > received_at
