SELECT plant, first(ts ORDER BY ym, ts) AS min_ts, last(ts ORDER BY ym, ts) AS max_ts
FROM pot_seconds GROUP BY plant
