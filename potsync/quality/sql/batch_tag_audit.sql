WITH listed AS (
    SELECT *, coalesce(regexp_full_match(sample_interval, '[0-9]{1,6}[smh]')
                       AND regexp_matches(sample_interval, '[1-9]'), false) AS is_readable
    FROM batch_tags
)
SELECT tag, 'no_creation_date' AS finding FROM listed GROUP BY tag HAVING count(creationdate) = 0
UNION SELECT tag, 'unreadable_interval' FROM listed WHERE NOT is_readable
UNION SELECT tag, 'conflicting_entries' FROM (SELECT DISTINCT * FROM batch_tags)
      GROUP BY tag HAVING count(*) > 1
UNION SELECT tag, 'never_read' FROM listed ANTI JOIN readings USING (tag)
UNION SELECT tag, 'read_before_creation' FROM listed JOIN readings USING (tag)
      GROUP BY tag HAVING min(ts) < min(creationdate)
