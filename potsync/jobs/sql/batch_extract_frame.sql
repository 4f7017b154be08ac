SELECT server, tag, sample_interval, server || tag AS path, batch_start::TIMESTAMP AS batch_start,
       time_bucket(to_seconds(step), ts, batch_start::TIMESTAMP) AS bucket_start, ts, numval, strval
FROM {{sampled_series}} JOIN readings USING (tag)
JOIN {{weekly_batches}} ON creationdate < batch_start AND ts >= batch_start AND ts < batch_end
QUALIFY row_number() OVER (
    PARTITION BY server, tag, sample_interval, bucket_start ORDER BY ts, seq) = 1
