SELECT
    location, date,
    total_cases - total_deaths AS survivors,
    survivors * 100 / nullif(total_cases, 0) AS survivor_perc
FROM cases
