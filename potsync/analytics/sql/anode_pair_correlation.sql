WITH cells AS {{anode_cells}}
SELECT plant, pot, a.anode AS anode_a, b.anode AS anode_b, count(*) AS second_count,
       CASE WHEN min(a.amps) < max(a.amps) AND min(b.amps) < max(b.amps)
            THEN corr(a.amps, b.amps) END AS correlation
FROM cells a JOIN cells b USING (plant, pot, ts) WHERE a.anode < b.anode
GROUP BY plant, pot, a.anode, b.anode HAVING count(*) >= 30
