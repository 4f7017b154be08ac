SELECT server, tag, sample_interval, creationdate,
       try_cast(left(sample_interval, -1) AS BIGINT)
           * CASE right(sample_interval, 1) WHEN 's' THEN 1 WHEN 'm' THEN 60 ELSE 3600 END AS step
FROM batch_tags WHERE regexp_full_match(sample_interval, '[0-9]{1,6}[smh]') AND step > 0
