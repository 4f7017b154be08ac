WITH calendar AS (
    SELECT plant, pot,
           unnest(generate_series(min_ts::DATE, max_ts::DATE, INTERVAL 1 DAY))::DATE AS day
    FROM {{pot_ranges}} WHERE pot IS NOT NULL
), loaded AS (
    SELECT *, ts::DATE AS day, coalesce(*COLUMNS('^iano')) AS anode FROM pot_seconds
)
SELECT plant, pot, day, count(DISTINCT ts) AS loaded_seconds,
       count(DISTINCT ts) / 86400 AS coverage,
       count(DISTINCT ts) FILTER (v IS NOT NULL) AS voltage_seconds,
       count(DISTINCT ts) FILTER (i IS NOT NULL) AS current_seconds,
       count(DISTINCT ts) FILTER (anode IS NOT NULL) AS anode_seconds
FROM calendar LEFT JOIN loaded USING (plant, pot, day) GROUP BY ALL
