SELECT location, max(new_cases) AS highest_new_cases, max(total_cases / nullif(population, 0) * 100) AS highest_perc
FROM cases
GROUP BY location
