SELECT plant, pot, max(ts) AS max_ts
FROM pot_seconds JOIN plants USING (plant) WHERE ym >= min_ym GROUP BY ALL
