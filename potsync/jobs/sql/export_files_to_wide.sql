WITH cells AS (
    SELECT date_trunc('second', line.ts) AS ts, plant, pot, kind, numval
    FROM {{export_files_ingest}} line JOIN {{valid_tags}} USING (tag)
    QUALIFY row_number() OVER (
        PARTITION BY plant, pot, date_trunc('second', line.ts), kind
        ORDER BY tag, line.ts, numval NULLS LAST) = 1
), exported AS (
    SELECT *, (year(ts) * 100 + month(ts))::INT AS ym FROM {{cells_to_columns}}
)
SELECT ts,
       coalesce(e.iano01, s.iano01) AS iano01, coalesce(e.iano02, s.iano02) AS iano02,
       coalesce(e.iano03, s.iano03) AS iano03, coalesce(e.iano04, s.iano04) AS iano04,
       coalesce(e.iano05, s.iano05) AS iano05, coalesce(e.iano06, s.iano06) AS iano06,
       coalesce(e.iano07, s.iano07) AS iano07, coalesce(e.iano08, s.iano08) AS iano08,
       coalesce(e.iano09, s.iano09) AS iano09, coalesce(e.iano10, s.iano10) AS iano10,
       coalesce(e.iano11, s.iano11) AS iano11, coalesce(e.iano12, s.iano12) AS iano12,
       coalesce(e.iano13, s.iano13) AS iano13, coalesce(e.iano14, s.iano14) AS iano14,
       coalesce(e.iano15, s.iano15) AS iano15, coalesce(e.iano16, s.iano16) AS iano16,
       coalesce(e.iano17, s.iano17) AS iano17, coalesce(e.iano18, s.iano18) AS iano18,
       coalesce(e.iano19, s.iano19) AS iano19, coalesce(e.iano20, s.iano20) AS iano20,
       coalesce(e.iano21, s.iano21) AS iano21, coalesce(e.iano22, s.iano22) AS iano22,
       coalesce(e.iano23, s.iano23) AS iano23, coalesce(e.iano24, s.iano24) AS iano24,
       coalesce(e.i, s.i) AS i, coalesce(e.v, s.v) AS v,
       plant, pot, ym
FROM pot_seconds s FULL JOIN exported e USING (plant, pot, ym, ts)
