SELECT plant, pot, tag, path, kind, period::INT AS period,
       greatest(frontier - to_days(period::INT), default_from_ts) AS start_time,
       frontier - to_days(period::INT - 1) AS end_time, start_time AS sync_time
FROM {{pot_frontiers}} JOIN {{tag_catalog_load}} USING (plant, pot),
     generate_series(1, 7) AS periods(period)
WHERE is_valid AND start_time < end_time
