WITH formed AS (
    SELECT * EXCLUDE (append_id) FROM staged_seconds
    QUALIFY row_number() OVER (PARTITION BY plant, pot, ym, ts ORDER BY append_id DESC) = 1
)
SELECT * FROM {{upserted_table}}
