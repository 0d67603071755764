SELECT location, date, total_cases, population, total_cases / nullif(population, 0) * 100 AS death_perc
FROM cases
ORDER BY location, date
