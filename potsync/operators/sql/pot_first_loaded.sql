SELECT plant, pot, min(ym) AS min_ym, first(ts ORDER BY ym, ts) AS min_ts,
       rank() OVER (PARTITION BY plant ORDER BY min(ym) DESC) = 1 AS least_filled
FROM pot_seconds WHERE pot IS NOT NULL GROUP BY plant, pot
