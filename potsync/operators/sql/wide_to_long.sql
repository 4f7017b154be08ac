SELECT plant, pot, ym, ts, kind, val
FROM (UNPIVOT pot_seconds ON COLUMNS('^(iano..|i|v)$') INTO NAME kind VALUE val)
