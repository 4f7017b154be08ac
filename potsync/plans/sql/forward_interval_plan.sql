WITH days AS (
    SELECT plant, pot, start_time AS origin,
           unnest(generate_series(start_time, TIMESTAMP '2024-08-14', INTERVAL 1 DAY)) AS day
    FROM {{pot_starts}}
)
SELECT plant, pot, tag, path, kind, (date_diff('day', origin, day) + 1)::INT AS period,
       day AS start_time, day + INTERVAL 1 DAY AS end_time, day AS sync_time
FROM days JOIN {{tag_catalog_load}} USING (plant, pot) WHERE is_valid
