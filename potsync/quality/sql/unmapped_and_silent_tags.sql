SELECT tag,
       CASE WHEN kind IS NULL THEN 'unmapped' WHEN max(ts) IS NULL THEN 'never_read'
            WHEN max(ts) < TIMESTAMP '2024-08-08' THEN 'silent' END AS finding,
       count(DISTINCT seq) AS reading_count, min(ts) AS first_ts, max(ts) AS last_ts
FROM readings FULL JOIN {{valid_tags}} USING (tag) GROUP BY tag, kind HAVING finding IS NOT NULL
