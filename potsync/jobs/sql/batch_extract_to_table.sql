SELECT tag, ts, numval, strval, year(ts)::INT AS year, month(ts)::INT AS month, day(ts)::INT AS day
FROM batch_tags JOIN readings USING (tag)
JOIN {{weekly_batches}} ON creationdate < batch_start AND ts >= batch_start AND ts < batch_end
QUALIFY row_number() OVER (PARTITION BY tag, date_trunc('minute', ts) ORDER BY ts, seq) = 1
