WITH low AS (
    SELECT *, lag(ts) OVER (PARTITION BY plant, pot, anode ORDER BY ts) AS previous
    FROM {{anode_cells}} JOIN plants USING (plant)
    WHERE anode <= anodes AND i > 0 AND amps < i / (2 * anodes)
), episodes AS (
    SELECT *, sum(if(ts <= previous + INTERVAL 60 SECOND, 0, 1))
        OVER (PARTITION BY plant, pot, anode ORDER BY ts) AS episode
    FROM low
)
SELECT plant, pot, anode, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS low_seconds,
       min(amps) AS min_current, avg(amps) AS mean_current
FROM episodes GROUP BY plant, pot, anode, episode HAVING count(*) >= 3
