WITH formed AS {{catch_up_rows}},
caught_up AS {{upserted_table}},
picked AS (
    SELECT *, coalesce(min_ts, default_to_ts)::DATE AS frontier
    FROM {{labelled_readings}} JOIN plants USING (plant)
    LEFT JOIN (SELECT plant, pot, min(ts) AS min_ts FROM caught_up GROUP BY ALL) USING (plant, pot)
    WHERE ts >= frontier - 7 AND ts < frontier AND ts >= default_from_ts
), ledger AS (
    SELECT plant, pot, ym, ts, 'before' AS step FROM pot_seconds
    UNION ALL SELECT plant, pot, ym, ts, 'forward' FROM formed
    UNION ALL SELECT plant, pot, ym, ts, 'between' FROM caught_up
    UNION ALL SELECT plant, pot, ym, ts, 'backward' FROM {{picked_to_wide}}
    UNION ALL SELECT plant, pot, ym, ts, 'replaced'
              FROM pot_seconds SEMI JOIN formed USING (plant, pot, ym, ts)
)
SELECT plant, pot, ym, count(*) FILTER (step = 'before') AS rows_before,
       count(*) FILTER (step = 'forward') AS forward_rows,
       count(*) FILTER (step = 'backward') AS backward_rows,
       count(*) FILTER (step = 'replaced') AS rows_replaced,
       count(*) FILTER (step IN ('between', 'backward')) AS rows_after,
       min(ts) AS min_ts, max(ts) AS max_ts
FROM ledger GROUP BY ALL
