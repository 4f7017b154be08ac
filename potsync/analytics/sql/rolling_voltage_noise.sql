SELECT plant, pot, ts, count(*) OVER recent AS second_count, avg(v) OVER recent AS mean_v,
       max(v) OVER recent - min(v) OVER recent AS swing_v
FROM {{clean_seconds}} WHERE v IS NOT NULL
WINDOW recent AS (PARTITION BY plant, pot ORDER BY ts RANGE INTERVAL 59 SECOND PRECEDING)
