WITH once AS (SELECT DISTINCT seq, tag, ts AS taken, numval FROM readings)
SELECT tag, date_trunc('second', taken) AS ts, (year(taken) * 100 + month(taken))::INT AS ym,
       min(taken) AS first_ts, first(numval ORDER BY taken, seq) AS numval,
       count(*) AS reading_count
FROM once GROUP BY ALL
