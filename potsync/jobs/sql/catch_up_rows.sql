WITH picked AS (
    SELECT * FROM {{labelled_readings}} JOIN {{pot_starts}} USING (plant, pot)
    WHERE ts >= start_time AND ts < TIMESTAMP '2024-08-15'
)
SELECT * FROM {{picked_to_wide}}
