SELECT grain, plant, if(grain = 'plant_month', NULL, pot) AS pot,
       date_trunc(if(grain = 'pot_day', 'day', 'month'), ts)::DATE AS period_start,
       count(*) AS second_count, sum(v * i) / 3600 AS energy_kwh, avg(v * i) AS mean_power_kw
FROM {{clean_seconds}}, unnest(['pot_day', 'pot_month', 'plant_month']) AS grains(grain)
WHERE v IS NOT NULL AND i IS NOT NULL GROUP BY ALL
