WITH listed AS (
    SELECT DISTINCT list_plant, path, substr(path, 14) AS tag, tag_layout, anodes
    FROM tag_listing JOIN plants ON plants.plant = list_plant
), kinds AS (
    SELECT *, substr(tag, 1, 3) AS plant,
           CASE WHEN ends_with(tag, 'VCUVE.PV') THEN 'v'
                WHEN ends_with(tag, 'IMFC.PV') THEN 'i'
                ELSE 'iano' || substr(tag, if(tag_layout = 'numbered', 23, 22), 2) END AS kind
    FROM listed
), spelled AS (
    SELECT *, CASE WHEN tag_layout = 'numbered' THEN substr(tag, if(kind = 'i', 16, 12), 4)
                   WHEN kind = 'i' THEN substr(tag, 15, 4)
                   ELSE if(substr(tag, 11, 1) = 'A', '1', '2') || substr(tag, 12, 3) END AS digits
    FROM kinds
)
SELECT list_plant, path, tag, plant,
       CASE WHEN regexp_full_match(digits, '[0-9]{4}') THEN digits::INT END AS pot, kind,
       plant = list_plant AND pot IS NOT NULL AND (
           kind IN ('i', 'v')
           OR (regexp_full_match(kind, 'iano[0-9]{2}')
               AND try_cast(substr(kind, 5) AS INT) BETWEEN 1 AND anodes)) AS is_valid
FROM spelled
