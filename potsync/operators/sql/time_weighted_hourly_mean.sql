WITH holds AS (
    SELECT tag, ts, numval,
           least(lead(ts) OVER (PARTITION BY tag ORDER BY ts), ts + INTERVAL 300 SECOND) AS till
    FROM {{first_deliveries}}
), parts AS (
    SELECT tag, numval, date_trunc('hour', ts) + to_hours(later) AS hour_start,
           epoch_us(least(till, hour_start + INTERVAL 1 HOUR))
               - epoch_us(greatest(ts, hour_start)) AS held
    FROM holds, unnest([0, 1]) AS hours(later) WHERE isfinite(numval)
)
SELECT tag, hour_start, sum(held) / 1e6 AS covered_seconds,
       sum(numval * held) / sum(held) AS mean_val
FROM parts WHERE held > 0 GROUP BY ALL
