SELECT
    location, population,
    max(total_cases) AS highest_case,
    max(total_cases / nullif(population, 0) * 100) AS population_infected_perc
FROM cases
GROUP BY ALL
ORDER BY population_infected_perc DESC NULLS LAST
