SELECT DISTINCT plant, pot, min_ts, default_from_ts,
       coalesce(min_ts, default_to_ts)::DATE::TIMESTAMP AS frontier
FROM {{valid_tags}} JOIN plants USING (plant) LEFT JOIN {{pot_ranges}} USING (plant, pot)
