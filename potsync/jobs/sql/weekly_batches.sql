SELECT day::DATE AS batch_start, day::DATE + 7 AS batch_end
FROM generate_series(DATE '2024-01-01', DATE '2024-08-15' - 7, INTERVAL 7 DAY) AS starts(day)
