WITH picked AS (
    SELECT * FROM {{labelled_readings}} r JOIN {{pot_ranges}} USING (plant, pot)
    WHERE ts BETWEEN min_ts AND max_ts AND NOT EXISTS (
        SELECT 1 FROM pot_seconds s
        WHERE s.plant = r.plant AND s.pot = r.pot AND s.ts::DATE = r.ts::DATE)
)
SELECT * FROM {{picked_to_wide}}
