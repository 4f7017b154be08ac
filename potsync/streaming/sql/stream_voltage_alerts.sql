SELECT plant, pot, time_bucket(INTERVAL 20 SECOND, ts) - to_seconds(earlier) AS window_start,
       count(DISTINCT second) AS high_seconds, min(ts) AS first_high_ts, max(numval) AS peak_v
FROM {{labelled_readings}}, unnest([0, 20, 40]) AS shifts(earlier)
WHERE kind = 'v' AND numval > 8 AND isfinite(numval)
GROUP BY ALL HAVING high_seconds >= 3
