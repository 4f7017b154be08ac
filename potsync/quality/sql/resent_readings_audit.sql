WITH resent AS (
    SELECT tag, ts, first(numval ORDER BY seq) AS kept, last(numval ORDER BY seq) AS newest
    FROM readings GROUP BY tag, ts HAVING count(DISTINCT seq) > 1
)
SELECT tag, (year(ts) * 100 + month(ts))::INT AS ym, count(*) AS resent_count,
       count(*) FILTER (kept IS DISTINCT FROM newest) AS revised_count,
       max(abs(newest - kept)) FILTER (isfinite(newest - kept)) AS max_revision
FROM resent GROUP BY ALL
