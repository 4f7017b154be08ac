SELECT DISTINCT plant, pot, max_ts,
       coalesce(max_ts + INTERVAL 1 SECOND, TIMESTAMP '2024-01-01')::DATE::TIMESTAMP AS start_time
FROM {{valid_tags}} JOIN {{due_plants}} USING (plant) LEFT JOIN {{pot_ranges}} USING (plant, pot)
