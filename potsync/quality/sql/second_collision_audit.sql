WITH cells AS (
    SELECT plant, pot, kind, second, count(DISTINCT seq) AS n, count(numval) AS numbers,
           first(numval ORDER BY tag, ts, seq) AS head,
           max(numval) FILTER (isfinite(numval)) - min(numval) FILTER (isfinite(numval)) AS spread
    FROM {{labelled_readings}} GROUP BY ALL
)
SELECT plant, pot, kind, count(*) AS second_count, count(*) FILTER (n > 1) AS collided_seconds,
       sum(n - 1)::BIGINT AS dropped_readings,
       count(*) FILTER (head IS NULL AND numbers > 0) AS masked_seconds, max(spread) AS max_spread
FROM cells GROUP BY ALL
