SELECT tag, count(DISTINCT seq) AS reading_count,
       max(epoch_us(ts) - epoch_us(landed_at)) / 1e6 AS max_lead_seconds,
       min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at
FROM readings WHERE ts > landed_at GROUP BY tag
