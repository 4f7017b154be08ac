WITH tags AS {{valid_tags}},
expected AS (
    SELECT DISTINCT plant, pot,
           unnest(['i', 'v'] || [printf('iano%02d', n) FOR n IN range(1, anodes + 1)]) AS kind
    FROM tags JOIN plants USING (plant)
), counted AS (
    SELECT plant, pot, kind, count(tag) AS n
    FROM expected LEFT JOIN tags USING (plant, pot, kind) GROUP BY ALL
)
SELECT plant, pot, sum(n)::BIGINT AS tag_count,
       coalesce(string_agg(kind, ',' ORDER BY kind) FILTER (n = 0), '') AS missing_kinds,
       coalesce(string_agg(kind, ',' ORDER BY kind) FILTER (n > 1), '') AS doubled_kinds,
       bool_and(n = 1) AS is_complete
FROM counted GROUP BY ALL
