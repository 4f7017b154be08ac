WITH source AS (
    SELECT plant, pot, ts, list_value(*COLUMNS('^(iano..|i|v)$')) AS formed
    FROM {{wide_table_build}}
), loaded AS (
    SELECT plant, pot, ts, list_value(*COLUMNS('^(iano..|i|v)$')) AS held
    FROM pot_seconds WHERE pot IS NOT NULL
), seconds AS (
    SELECT plant, pot, ts,
           CASE WHEN count(held) = 0 THEN 'source' WHEN count(formed) = 0 THEN 'table'
                WHEN bool_and(formed IS NOT DISTINCT FROM held) THEN 'equal'
                ELSE 'differing' END AS outcome
    FROM source FULL JOIN loaded USING (plant, pot, ts) GROUP BY plant, pot, ts
)
SELECT plant, pot, ts::DATE AS day, count(*) FILTER (outcome = 'equal') AS equal_seconds,
       count(*) FILTER (outcome = 'differing') AS differing_seconds,
       count(*) FILTER (outcome = 'source') AS source_only,
       count(*) FILTER (outcome = 'table') AS table_only
FROM seconds GROUP BY ALL
