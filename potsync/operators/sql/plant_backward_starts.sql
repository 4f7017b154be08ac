SELECT plant, coalesce(min_ts, default_to_ts) AS first_ts, min_ts IS NOT NULL AS loaded
FROM plants LEFT JOIN {{plant_extent}} USING (plant)
