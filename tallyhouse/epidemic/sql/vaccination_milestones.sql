WITH days AS (
    SELECT * FROM cases QUALIFY row_number() OVER (PARTITION BY location, date ORDER BY reportedat DESC) = 1
),
doses AS (
    SELECT * FROM vaccinations QUALIFY row_number() OVER (PARTITION BY location, date ORDER BY reportedat DESC) = 1
),
targets AS (
    SELECT location, unnest([1, 10, 25, 50])::BIGINT AS milestone, arg_max(population, date) AS population
    FROM days
    WHERE continent IS NOT NULL AND population > 0
    GROUP BY location
),
progress AS (
    SELECT *, sum(new_vaccinations) OVER (PARTITION BY location ORDER BY date) AS so_far
    FROM doses
    WHERE new_vaccinations IS NOT NULL
)
SELECT
    location, milestone, population,
    min(date) FILTER (so_far * 100 >= milestone * population) AS reached_date,
    reached_date - min(date) FILTER (new_vaccinations > 0) AS days_taken
FROM targets
LEFT JOIN progress USING (location)
GROUP BY location, milestone, population
