-- "progress" holds each pot's latest second before the run with that limit.
WITH RECURSIVE labelled AS {{labelled_readings}},
progress AS (
    SELECT TIMESTAMP '2024-08-12' AS run_limit, plant, pot, max_ts
    FROM (SELECT DISTINCT plant, pot FROM labelled) FULL JOIN {{pot_ranges}} USING (plant, pot)
    UNION ALL
    SELECT run_limit + INTERVAL 1 DAY, p.plant, p.pot, greatest(max_ts, max(second))
    FROM (SELECT *, max(max_ts) OVER (PARTITION BY plant) AS plant_ts FROM progress) p
    LEFT JOIN labelled r ON r.plant = p.plant AND r.pot = p.pot
        AND coalesce(plant_ts <= run_limit - INTERVAL 1 DAY, true)
        AND ts >= coalesce(max_ts + INTERVAL 1 SECOND, TIMESTAMP '2024-01-01')::DATE
        AND ts < run_limit AND landed_at < run_limit
    WHERE run_limit < TIMESTAMP '2024-08-15'
    GROUP BY run_limit, p.plant, p.pot, max_ts
), starts AS (
    SELECT run_limit, plant, pot,
           coalesce(max_ts + INTERVAL 1 SECOND, TIMESTAMP '2024-01-01')::DATE::TIMESTAMP
               AS start_time
    FROM progress
    QUALIFY coalesce(
        max(max_ts) OVER (PARTITION BY run_limit, plant) <= run_limit - INTERVAL 1 DAY, true)
), formed AS (
    SELECT DISTINCT run_limit, plant, pot, start_time, second
    FROM starts JOIN labelled USING (plant, pot)
    WHERE ts >= start_time AND ts < run_limit AND landed_at < run_limit
), judged AS (
    SELECT *, run_limit > min(run_limit) OVER (PARTITION BY plant, pot, second) OR EXISTS (
        SELECT 1 FROM pot_seconds s WHERE s.plant = f.plant AND s.pot = f.pot AND s.ts = second
            AND s.ym = year(second) * 100 + month(second)
    ) AS was_loaded
    FROM formed f
)
SELECT run_limit, plant, pot, start_time, count(*) FILTER (NOT was_loaded) AS seconds_added,
       count(*) FILTER (was_loaded) AS seconds_replaced, max(second) AS last_ts
FROM judged GROUP BY ALL
