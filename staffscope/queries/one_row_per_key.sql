-- A panel without repeated keys; where a table has several values for one, the greatest counts.
-- Each table is reduced to its key before the joins; otherwise repeats would multiply.
WITH supply AS (
    SELECT year, region, profession, max(workforce_supply) AS workforce_supply
    FROM workforce_clean
    WHERE region IS NOT NULL AND profession IS NOT NULL
    GROUP BY year, region, profession
), residents AS (
    SELECT year, region, max(population) AS population FROM population_clean GROUP BY year, region
), demand AS (
    SELECT year, region, max(demand_indicator) AS demand_indicator FROM demand_clean GROUP BY year, region
)
SELECT year, region, profession, workforce_supply, population, demand_indicator
FROM supply
LEFT JOIN residents USING (year, region)
LEFT JOIN demand USING (year, region);

/* To see what the standard join would have repeated:
   SELECT year, region, profession, count(*) FROM workforce_clean GROUP BY ALL HAVING count(*) > 1; */
