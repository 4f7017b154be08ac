WITH counted AS (
    SELECT 'pot_seconds' AS table_name, plant, pot, ym FROM pot_seconds
    UNION ALL BY NAME
    SELECT 'pot_seconds' AS table_name, plant, pot, ym, ts FROM {{staging_publish}}
    UNION ALL BY NAME
    SELECT 'tag_archive' AS table_name, year, month, day FROM tag_archive
    UNION ALL BY NAME
    SELECT 'tag_archive' AS table_name, year, month, day, ts FROM {{archive_catch_up}}
)
SELECT table_name, plant, pot, ym, year, month, day, count(*) - count(ts) AS rows_before,
       count(ts) AS rows_after, min(ts) AS min_ts, max(ts) AS max_ts
FROM counted GROUP BY ALL
