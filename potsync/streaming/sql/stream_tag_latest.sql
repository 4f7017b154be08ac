SELECT tag, max(ts) AS last_ts, first(numval ORDER BY ts DESC, seq) AS numval,
       first(strval ORDER BY ts DESC, seq) AS strval,
       max(ts) FILTER (isfinite(numval)) AS good_ts,
       first(numval ORDER BY ts DESC, seq) FILTER (isfinite(numval)) AS good_val
FROM readings GROUP BY tag
