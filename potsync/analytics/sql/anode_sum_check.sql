WITH seconds AS (
    SELECT plant, pot, ts, i, anodes, list_value(*COLUMNS('^iano')) AS currents
    FROM {{clean_seconds}} JOIN plants USING (plant)
), ratios AS (
    SELECT *, CASE WHEN i > 0 AND list_count(currents[1:anodes]) = anodes
                   THEN list_sum(currents[1:anodes]) / i END AS ratio
    FROM seconds
)
SELECT plant, pot, ts::DATE AS day, count(*) AS second_count, count(ratio) AS checked_seconds,
       count(*) FILTER (ratio < 0.95 OR ratio > 1.05) AS off_seconds, avg(ratio) AS mean_ratio
FROM ratios GROUP BY ALL
