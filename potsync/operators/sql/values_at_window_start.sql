SELECT request_id, t.tag, kind, ts AS reading_ts, numval
FROM extract_requests JOIN {{valid_tags}} t USING (plant, pot)
LEFT JOIN readings r ON r.tag = t.tag AND r.ts <= start_time
WHERE start_time IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY request_id, t.tag ORDER BY ts DESC, seq) = 1
