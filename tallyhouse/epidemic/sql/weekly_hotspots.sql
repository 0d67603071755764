WITH days AS (
    SELECT * FROM cases QUALIFY row_number() OVER (PARTITION BY location, date ORDER BY reportedat DESC) = 1
),
weeks AS (
    SELECT
        date_trunc('week', date)::DATE AS week_start, continent, location,
        sum(new_cases)::BIGINT AS week_cases,
        sum(new_cases)::BIGINT * 100000 / max(population) AS incidence
    FROM days
    WHERE continent IS NOT NULL AND new_cases IS NOT NULL AND population > 0
    GROUP BY ALL
)
SELECT *, dense_rank() OVER (PARTITION BY week_start, continent ORDER BY incidence DESC) AS rk
FROM weeks
WHERE week_cases > 0
QUALIFY rk <= 3
