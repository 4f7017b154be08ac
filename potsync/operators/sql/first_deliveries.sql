SELECT * FROM readings QUALIFY row_number() OVER (PARTITION BY tag, ts ORDER BY seq) = 1
