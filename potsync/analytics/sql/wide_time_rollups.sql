SELECT grain, plant, pot, kind, date_trunc(grain, ts)::TIMESTAMP AS bucket_start,
       count(*) AS value_count, min(val) AS min_val, max(val) AS max_val, avg(val) AS mean_val
FROM (UNPIVOT {{clean_seconds}} ON COLUMNS('^(iano..|i|v)$') INTO NAME kind VALUE val),
     unnest(['minute', 'hour', 'day']) AS grains(grain)
GROUP BY ALL
