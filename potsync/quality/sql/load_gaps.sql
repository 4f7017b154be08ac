WITH gaps AS (
    SELECT plant, pot, ts + INTERVAL 1 SECOND AS gap_start,
           lead(ts) OVER (PARTITION BY plant, pot ORDER BY ts) AS gap_end
    FROM pot_seconds WHERE pot IS NOT NULL QUALIFY gap_end >= gap_start + INTERVAL 60 SECOND
)
SELECT g.*, date_diff('second', gap_start, gap_end) AS missing_seconds,
       count(DISTINCT second) AS recoverable_seconds
FROM gaps g LEFT JOIN {{labelled_readings}} r
    ON r.plant = g.plant AND r.pot = g.pot AND ts >= gap_start AND ts < gap_end
GROUP BY ALL
