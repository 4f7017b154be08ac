WITH seconds AS (
    SELECT plant, pot, ym, ts, count(*) AS copies, count(DISTINCT s) AS versions
    FROM pot_seconds s GROUP BY ALL
)
SELECT plant, pot, ym, sum(copies)::BIGINT AS row_count, count(*) AS second_count,
       count(*) FILTER (copies > 1) AS repeated_seconds,
       count(*) FILTER (versions > 1) AS conflicting_seconds
FROM seconds GROUP BY ALL
