WITH cells AS (
    SELECT date_trunc('minute', a.ts) AS ts, plant, pot, kind, numval
    FROM tag_archive a JOIN {{valid_tags}} USING (tag)
    QUALIFY row_number() OVER (PARTITION BY plant, pot, kind, date_trunc('minute', a.ts)
                               ORDER BY tag, a.ts, numval NULLS LAST) = 1
)
SELECT ts, COLUMNS('^(iano..|i|v)$'), plant, pot, (year(ts) * 100 + month(ts))::INT AS ym
FROM {{cells_to_columns}}
