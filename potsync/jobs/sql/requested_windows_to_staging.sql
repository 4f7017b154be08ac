WITH cells AS (
    SELECT request_id, second AS ts, plant, pot, kind, numval
    FROM {{extended_requests}} JOIN {{labelled_readings}} r USING (plant, pot)
    WHERE r.ts >= start_time AND r.ts < final_end
    QUALIFY row_number() OVER (PARTITION BY request_id, second, kind ORDER BY tag, r.ts, seq) = 1
)
SELECT request_id, ts, COLUMNS('^(iano..|i|v)$'), plant, pot,
       (year(ts) * 100 + month(ts))::INT AS ym
FROM {{cells_to_columns}}
