-- The wide seconds of the relation "picked", which holds labelled readings.
WITH cells AS (
    SELECT second AS ts, plant, pot, kind, numval FROM picked
    QUALIFY row_number() OVER (
        PARTITION BY plant, pot, second, kind ORDER BY tag, picked.ts, seq) = 1
)
SELECT ts, COLUMNS('^(iano..|i|v)$'), plant, pot, (year(ts) * 100 + month(ts))::INT AS ym
FROM {{cells_to_columns}}
