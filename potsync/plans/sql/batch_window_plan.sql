WITH batches AS (
    SELECT day::DATE AS batch_start, least(day::DATE + 7, DATE '2024-08-15') AS batch_end
    FROM range(DATE '2024-01-01', DATE '2024-08-15', INTERVAL 7 DAY) AS starts(day)
), members AS (
    SELECT DISTINCT batches.*, tag FROM batches LEFT JOIN batch_tags ON creationdate < batch_start
)
SELECT batch_start, batch_end, batch_end - 1 AS last_day, batch_end = batch_start + 7 AS is_whole,
       count(DISTINCT m.tag) AS tag_count, count(DISTINCT seq) AS reading_count
FROM members m LEFT JOIN readings r ON r.tag = m.tag AND ts >= batch_start AND ts < batch_end
GROUP BY ALL
