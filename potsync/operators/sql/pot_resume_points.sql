SELECT plant, pot, max_ts + INTERVAL 1 SECOND AS resume_ts, resume_ts::DATE::TIMESTAMP AS start_time
FROM {{pot_ranges}} WHERE pot IS NOT NULL AND max_ts <= TIMESTAMP '2024-08-14'
