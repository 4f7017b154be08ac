SELECT plant, pot, ts,
       max(CASE WHEN isfinite(COLUMNS('^(iano..|i|v)$')) THEN COLUMNS('^(iano..|i|v)$') END) AS "\1"
FROM pot_seconds WHERE pot IS NOT NULL GROUP BY plant, pot, ts
