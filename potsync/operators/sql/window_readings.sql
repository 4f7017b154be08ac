SELECT DISTINCT request_id, seq, plant, pot, kind, tag, ts, numval
FROM extract_requests JOIN {{labelled_readings}} USING (plant, pot)
WHERE ts >= start_time AND ts < end_time
