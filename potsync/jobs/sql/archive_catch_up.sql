SELECT * FROM tag_archive
UNION ALL
SELECT tag, ts, numval, strval, year(ts)::INT, month(ts)::INT, day(ts)::INT
FROM {{first_deliveries}} JOIN {{tag_last_archived}} USING (tag)
WHERE ts > last_ts AND ts < TIMESTAMP '2024-08-15'
