SELECT tag, ts, numval, strval FROM readings SEMI JOIN batch_tags USING (tag)
WHERE ts >= DATE '2024-01-01'
  AND ts < DATE '2024-01-01' + ((DATE '2024-08-15' - DATE '2024-01-01') // 30 * 30)::INT
QUALIFY row_number() OVER (
    PARTITION BY tag, time_bucket(INTERVAL 10 SECOND, ts) ORDER BY ts, seq) = 1
