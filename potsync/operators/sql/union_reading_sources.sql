WITH history AS (
    SELECT tag, ts, numval, seq, 'readings' AS source FROM readings
    UNION ALL SELECT tag, ts, numval, NULL, 'archive' FROM tag_archive
)
SELECT tag, ts, numval, source, count(*) OVER (PARTITION BY tag, ts) AS copies
FROM history
QUALIFY row_number() OVER (PARTITION BY tag, ts ORDER BY seq NULLS LAST, numval NULLS LAST) = 1
