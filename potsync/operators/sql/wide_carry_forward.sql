WITH measured AS (
    SELECT *, list_count(list_value(*COLUMNS('^(iano..|i|v)$'))) AS measured_count
    FROM {{clean_seconds}}
), filled AS (
    SELECT plant, pot, ts, measured_count,
           last_value(COLUMNS('^(iano..|i|v)$') IGNORE NULLS)
               OVER (PARTITION BY plant, pot ORDER BY ts) AS "\1"
    FROM measured
)
SELECT * EXCLUDE (measured_count),
       (list_count(list_value(*COLUMNS('^(iano..|i|v)$'))) - measured_count)::INT AS filled_count
FROM filled
