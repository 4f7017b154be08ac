WITH linked AS (
    SELECT *, lag(ts) OVER (PARTITION BY plant, pot ORDER BY ts) AS previous
    FROM {{labelled_readings}}
), sessions AS (
    SELECT *, sum(if(ts <= previous + INTERVAL 60 SECOND, 0, 1))
        OVER (PARTITION BY plant, pot ORDER BY ts) AS session
    FROM linked
)
SELECT plant, pot, min(ts) AS start_ts, max(ts) AS end_ts, count(DISTINCT tag) AS tag_count,
       max(landed_at) AS last_landed_at
FROM sessions GROUP BY plant, pot, session
