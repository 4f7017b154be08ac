WITH ahead AS (
    SELECT plant, pot FROM {{pot_ranges}} WHERE pot IS NOT NULL
    QUALIFY rank() OVER (PARTITION BY plant ORDER BY date_trunc('month', min_ts) DESC) > 1
)
SELECT plant, pot, (year(ts) * 100 + month(ts))::INT AS ym, count(DISTINCT second) AS rows_written
FROM {{labelled_readings}} JOIN {{pot_frontiers}} USING (plant, pot)
ANTI JOIN ahead USING (plant, pot)
WHERE ts >= frontier - INTERVAL 7 DAY AND ts < frontier AND ts >= default_from_ts
GROUP BY ALL
