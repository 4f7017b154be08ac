SELECT tag, coalesce(max(ts), TIMESTAMP '2020-09-21') AS last_ts, count(ts) > 0 AS archived
FROM batch_tags LEFT JOIN tag_archive USING (tag) GROUP BY tag
