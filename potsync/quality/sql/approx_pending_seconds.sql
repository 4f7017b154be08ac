SELECT plant, pot,
       CASE WHEN min_ts IS NULL THEN 'unloaded' WHEN second < min_ts THEN 'backward'
            WHEN second > max_ts THEN 'forward' END AS direction,
       count(*) AS reading_count, count(DISTINCT second) AS pending_seconds
FROM {{labelled_readings}} LEFT JOIN {{pot_ranges}} USING (plant, pot)
WHERE direction IS NOT NULL GROUP BY ALL
