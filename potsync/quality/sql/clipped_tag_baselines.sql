WITH RECURSIVE kept AS (
    SELECT 0 AS pass, tag, numval FROM (SELECT DISTINCT seq, tag, numval FROM readings)
    WHERE isfinite(numval)
    UNION ALL
    SELECT pass + 1, tag, numval FROM kept JOIN (
        SELECT tag, avg(numval) AS centre, stddev_samp(numval) AS spread,
               min(numval) = max(numval) AS is_flat
        FROM kept GROUP BY tag
    ) USING (tag)
    WHERE pass < 5 AND (is_flat OR abs(numval - centre) <= 3 * spread)
), passes AS (
    SELECT tag, pass, count(*) AS n, avg(numval) AS centre, min(numval) AS low, max(numval) AS high
    FROM kept GROUP BY ALL
)
SELECT tag, max(n) AS value_count, min(n) AS kept_count, (count(DISTINCT n) - 1)::INT AS rounds,
       arg_max(centre, pass) AS mean_val, max(low) AS min_val, min(high) AS max_val
FROM passes GROUP BY tag
