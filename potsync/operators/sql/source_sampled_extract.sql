SELECT server, tag, sample_interval, server || tag AS path, TIMESTAMP '2024-01-01' AS sync_time,
       time_bucket(to_seconds(step), ts, TIMESTAMP '2024-01-01') AS bucket_start, ts, numval, strval
FROM {{sampled_series}} JOIN readings USING (tag)
QUALIFY row_number() OVER (
    PARTITION BY server, tag, sample_interval, bucket_start ORDER BY ts, seq) = 1
