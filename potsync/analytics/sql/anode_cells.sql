-- One row per cleaned second and anode that has a current.
SELECT plant, pot, ts, i, right(kind, 2)::INT AS anode, amps
FROM (UNPIVOT {{clean_seconds}} ON COLUMNS('^iano') INTO NAME kind VALUE amps)
