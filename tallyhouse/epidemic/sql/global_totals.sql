SELECT *, total_deaths / nullif(total_cases, 0) * 100 AS death_perc
FROM (
    SELECT sum(new_cases)::BIGINT AS total_cases, sum(new_deaths)::BIGINT AS total_deaths
    FROM cases
    WHERE continent IS NOT NULL
)
