SELECT (year(ts) * 100 + month(ts))::INT AS ym, tag, count(*) AS tag_rows,
       (sum(count(*)) OVER (PARTITION BY ym))::BIGINT AS month_rows
FROM readings GROUP BY ym, tag QUALIFY tag_rows * 100 >= month_rows
