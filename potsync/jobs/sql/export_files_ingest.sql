WITH split AS (
    SELECT *, string_split(line, chr(9)) AS f FROM export_lines
    WHERE line != '' AND f != ['tag', 'ts', 'numval', 'strval']
), judged AS (
    SELECT *, try_cast(rtrim(f[2], 'Z') AS TIMESTAMP) AS moment, try_cast(f[3] AS DOUBLE) AS amount,
        CASE WHEN len(f) != 4 THEN 'field_count'
             WHEN f[1] = '' THEN 'tag'
             WHEN NOT regexp_full_match(f[2], '\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d{1,6})?Z?')
                  OR moment IS NULL OR f[2][12:13] > '23' OR f[2][1:4] = '0000' THEN 'ts'
             WHEN f[3] != '' AND NOT (regexp_full_match(f[3], '[+-]?\d+(\.\d+)?([eE][+-]?\d+)?')
                                      AND coalesce(isfinite(amount), false)) THEN 'numval'
        END AS reject_reason
    FROM split
)
SELECT file_name, f[1] AS tag, moment AS ts, amount AS numval, nullif(f[4], '') AS strval
FROM judged WHERE reject_reason IS NULL
UNION ALL BY NAME
SELECT file_name, reject_reason, line AS raw_line FROM judged WHERE reject_reason IS NOT NULL
