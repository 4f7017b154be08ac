WITH picked AS (SELECT * FROM {{labelled_readings}} WHERE landed_at <= ts + INTERVAL 1 DAY)
SELECT * FROM {{picked_to_wide}}
WHERE ts + INTERVAL 1 SECOND <= (SELECT max(ts) FROM picked) - INTERVAL 2 DAY
