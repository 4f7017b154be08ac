WITH found AS (
    SELECT request_id, date_diff('day', end_time, final_end)::INT AS days_added, final_end,
           first_ts, count(DISTINCT seq) AS readings
    FROM {{extended_requests}} JOIN {{labelled_readings}} USING (plant, pot)
    WHERE ts >= start_time AND ts < final_end GROUP BY ALL
)
SELECT request_id, days_added, final_end, first_ts, coalesce(readings, 0) AS reading_count
FROM extract_requests LEFT JOIN found USING (request_id)
WHERE plant IS NOT NULL AND pot IS NOT NULL AND start_time < end_time
