SELECT location, date, total_cases AS infected, total_cases / nullif(population, 0) * 100 AS infected_perc FROM cases
