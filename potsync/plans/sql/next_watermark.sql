WITH kept AS (
    SELECT plant, start_time + INTERVAL 1 DAY AS end_time
    FROM {{pot_starts}} WHERE end_time <= TIMESTAMP '2024-08-15'
)
SELECT plant, count(end_time) AS pots_planned, min(end_time) AS plant_watermark,
       (SELECT min(end_time) FROM kept) AS overall_watermark
FROM {{due_plants}} LEFT JOIN kept USING (plant) GROUP BY plant
