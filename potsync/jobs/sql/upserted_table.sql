-- The wide table after an upsert of the relation "formed".
SELECT * FROM formed
UNION ALL BY NAME
SELECT * FROM pot_seconds s WHERE NOT EXISTS (
    SELECT 1 FROM formed f
    WHERE f.plant = s.plant AND f.pot IS NOT DISTINCT FROM s.pot AND f.ym = s.ym AND f.ts = s.ts)
