WITH known AS (
    SELECT plant, min_ts, coalesce(max_ts, TIMESTAMP '2024-01-01') AS max_ts,
           anodes IS NOT NULL AS requested
    FROM {{plant_extent}} FULL JOIN plants USING (plant)
)
SELECT plant, min_ts, max_ts, date_diff('second', max_ts, TIMESTAMP '2024-08-15') AS lag_seconds,
       requested
FROM known WHERE max_ts <= TIMESTAMP '2024-08-14'
