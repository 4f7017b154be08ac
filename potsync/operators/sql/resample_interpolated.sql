WITH segments AS (
    SELECT tag, epoch_us(ts) AS t0, numval AS y0,
           epoch_us(lead(ts) OVER series) AS t1, lead(numval) OVER series AS y1
    FROM {{first_deliveries}} WINDOW series AS (PARTITION BY tag ORDER BY ts)
), instants AS (
    SELECT *, unnest(range(t0 - t0 % 5000000, t0 + 60000001, 5000000)) AS t
    FROM segments WHERE isfinite(y0)
)
SELECT tag, make_timestamp(t) AS grid_ts,
       if(t = t0, y0, y0 + (y1 - y0) * (t - t0) / (t1 - t0)) AS val
FROM instants WHERE t = t0 OR (t > t0 AND t < t1 AND t1 - t0 <= 60000000 AND isfinite(y1))
