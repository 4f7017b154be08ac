WITH picked AS (
    SELECT * FROM {{labelled_readings}} JOIN {{pot_ranges}} USING (plant, pot)
    WHERE second BETWEEN min_ts AND max_ts
    QUALIFY bool_or(landed_at > ts + INTERVAL 1 HOUR) OVER (PARTITION BY plant, pot, second)
)
SELECT *, (SELECT count(*) FROM pot_seconds s
           WHERE s.plant = w.plant AND s.pot = w.pot AND s.ym = w.ym AND s.ts = w.ts)
       AS rows_replaced
FROM {{picked_to_wide}} w
