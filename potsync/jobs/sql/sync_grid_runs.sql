SELECT tag, sample_interval,
       time_bucket(to_seconds(step), ts, TIMESTAMP '2024-04-10 06:30:07') AS bucket_start,
       ts, numval, strval
FROM {{sampled_series}} JOIN readings USING (tag)
QUALIFY row_number() OVER (PARTITION BY tag, sample_interval, bucket_start ORDER BY ts, seq) = 1
