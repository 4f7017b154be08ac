WITH statuses AS (
    SELECT tag, ts, CASE WHEN numval IS NULL THEN translate(
        trim(coalesce(strval, ''), ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
    ) END AS status
    FROM {{first_deliveries}}
), runs AS (
    SELECT *, lead(ts) OVER (PARTITION BY tag ORDER BY ts) AS next_ts,
           row_number() OVER (PARTITION BY tag ORDER BY ts)
               - row_number() OVER (PARTITION BY tag, status ORDER BY ts) AS run
    FROM statuses
)
SELECT tag, min(ts) AS start_ts, max(ts) AS end_ts, status, count(*) AS reading_count,
       last(next_ts ORDER BY ts) AS cleared_ts
FROM runs WHERE status IS NOT NULL GROUP BY tag, status, run
