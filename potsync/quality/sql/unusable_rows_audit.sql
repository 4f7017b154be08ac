SELECT plant, count(*) AS row_count,
       count(*) FILTER (ym != strftime(ts, '%Y%m')::INT) AS misfiled_rows,
       count(*) - count(pot) AS rows_without_pot,
       count(*) FILTER (cell_count = 0) AS rows_without_values,
       plant IN (SELECT plant FROM plants) AS requested
FROM (SELECT *, list_count(list_value(*COLUMNS('^(iano..|i|v)$'))) AS cell_count FROM pot_seconds)
GROUP BY plant
