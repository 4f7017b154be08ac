WITH complete AS (
    SELECT * FROM {{anode_cells}} JOIN plants USING (plant) WHERE anode <= anodes
    QUALIFY count(*) OVER (PARTITION BY plant, pot, ts) = anodes
), means AS (
    SELECT plant, pot, ts::DATE AS day, anode, count(*) AS second_count, avg(amps) AS mean_current
    FROM complete GROUP BY ALL
)
SELECT *, CASE WHEN sum(mean_current) OVER pot_day > 0
               THEN mean_current / sum(mean_current) OVER pot_day END AS share,
       (rank() OVER (pot_day ORDER BY mean_current DESC))::INT AS load_rank
FROM means WINDOW pot_day AS (PARTITION BY plant, pot, day)
