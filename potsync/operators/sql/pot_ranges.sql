SELECT plant, pot, min(ts) AS min_ts, max(ts) AS max_ts FROM pot_seconds GROUP BY ALL
