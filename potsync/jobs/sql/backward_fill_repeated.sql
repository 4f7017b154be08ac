WITH RECURSIVE pots AS {{pot_frontiers}},
allowed AS (
    SELECT r.* FROM {{labelled_readings}} r JOIN pots USING (plant, pot)
    WHERE ts >= default_from_ts AND ts < frontier
), runs AS (
    SELECT plant, pot, 0 AS run, frontier FROM pots
    UNION ALL
    SELECT plant, pot, run + 1, min(ts)::DATE::TIMESTAMP
    FROM runs JOIN allowed USING (plant, pot)
    WHERE run < 20 AND ts >= frontier - INTERVAL 7 DAY AND ts < frontier GROUP BY plant, pot, run
), reached AS (
    SELECT plant, pot, max(run) AS runs_with_rows, min(frontier) AS reach FROM runs GROUP BY ALL
), picked AS (
    SELECT * FROM allowed JOIN reached USING (plant, pot) WHERE ts >= reach
), added AS (
    SELECT plant, pot, ts, list_count(list_value(*COLUMNS('^(iano..|i|v)$'))) AS cell_count
    FROM {{picked_to_wide}}
)
SELECT plant, pot, min_ts AS first_ts_before, least(min_ts, min(ts)) AS first_ts_after,
       runs_with_rows, count(ts) AS rows_added, coalesce(sum(cell_count), 0)::BIGINT AS values_added
FROM pots JOIN reached USING (plant, pot) LEFT JOIN added USING (plant, pot)
GROUP BY plant, pot, min_ts, runs_with_rows
