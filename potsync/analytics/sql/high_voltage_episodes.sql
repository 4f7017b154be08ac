WITH seconds AS (SELECT plant, pot, ts, v FROM {{clean_seconds}}),
high AS (
    SELECT *, lag(ts) OVER (PARTITION BY plant, pot ORDER BY ts) AS previous
    FROM seconds WHERE v > 8
), numbered AS (
    SELECT *, sum(if(ts <= previous + INTERVAL 5 SECOND, 0, 1))
        OVER (PARTITION BY plant, pot ORDER BY ts) AS episode
    FROM high
), episodes AS (
    SELECT plant, pot, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS high_seconds,
           max(v) AS peak_v, first(ts ORDER BY v DESC, ts) AS peak_ts
    FROM numbered GROUP BY plant, pot, episode
)
SELECT *, (SELECT avg(v) FROM seconds s
           WHERE s.plant = e.plant AND s.pot = e.pot
             AND ts >= start_ts - INTERVAL 30 SECOND AND ts < start_ts) AS prior_mean_v
FROM episodes e
