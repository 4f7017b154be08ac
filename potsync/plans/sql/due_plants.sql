SELECT plant FROM plants
WHERE plant NOT IN (SELECT plant FROM pot_seconds WHERE ts > TIMESTAMP '2024-08-14')
