SELECT DISTINCT seq, tag, ts, numval, strval,
       year(ts)::INT AS year, month(ts)::INT AS month, day(ts)::INT AS day
FROM readings
