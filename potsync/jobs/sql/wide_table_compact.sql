SELECT * EXCLUDE (cells)
FROM (SELECT *, list_value(*COLUMNS('^(iano..|i|v)$')) AS cells FROM pot_seconds)
QUALIFY row_number() OVER (
    PARTITION BY plant, pot, ym, ts ORDER BY list_count(cells) DESC, cells) = 1
