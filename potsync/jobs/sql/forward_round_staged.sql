WITH picked AS (
    SELECT * FROM {{labelled_readings}} JOIN {{pot_starts}} USING (plant, pot)
    WHERE ts >= coalesce(max_ts::DATE, DATE '2024-01-01') AND ts < TIMESTAMP '2024-08-15'
    QUALIFY ts::DATE = min(ts::DATE) OVER (PARTITION BY plant, pot)
)
SELECT * FROM {{picked_to_wide}}
