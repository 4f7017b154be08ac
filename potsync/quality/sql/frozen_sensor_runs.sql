WITH linked AS (
    SELECT tag, ts, numval,
           numval = lag(numval) OVER series
               AND ts <= lag(ts) OVER series + INTERVAL 60 SECOND AS continues
    FROM {{first_deliveries}} WINDOW series AS (PARTITION BY tag ORDER BY ts)
), runs AS (
    SELECT *, sum(if(continues, 0, 1)) OVER (PARTITION BY tag ORDER BY ts) AS run FROM linked
)
SELECT tag, min(ts) AS start_ts, max(ts) AS end_ts, numval, count(*) AS reading_count
FROM runs WHERE isfinite(numval) GROUP BY tag, run, numval
HAVING count(*) >= 5 AND max(ts) >= min(ts) + INTERVAL 4 SECOND
