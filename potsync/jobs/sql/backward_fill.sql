WITH picked AS (
    SELECT * FROM {{labelled_readings}} JOIN {{pot_frontiers}} USING (plant, pot)
    WHERE ts >= frontier - INTERVAL 7 DAY AND ts < frontier AND ts >= default_from_ts
)
SELECT * FROM {{picked_to_wide}} UNION ALL BY NAME SELECT * FROM pot_seconds
