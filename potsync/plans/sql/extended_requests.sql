WITH firsts AS (
    SELECT request_id, plant, pot, start_time, end_time, min(ts) AS first_ts
    FROM extract_requests JOIN {{labelled_readings}} USING (plant, pot)
    WHERE start_time < end_time AND ts >= start_time GROUP BY ALL
), tries AS (
    SELECT *, unnest(generate_series(end_time, TIMESTAMP '2024-08-15', INTERVAL 1 DAY)) AS tried
    FROM firsts
)
SELECT * EXCLUDE (tried), min(tried) AS final_end FROM tries WHERE first_ts < tried GROUP BY ALL
