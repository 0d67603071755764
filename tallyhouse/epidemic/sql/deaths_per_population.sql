WITH latest AS (
    SELECT *
    FROM cases
    WHERE continent IS NOT NULL AND total_deaths IS NOT NULL AND population > 0
    QUALIFY row_number() OVER (PARTITION BY location ORDER BY date DESC, reportedat DESC) = 1
)
SELECT
    CASE grouping(continent, location) WHEN 0 THEN 'location' WHEN 1 THEN 'continent' ELSE 'all' END AS level,
    continent, location,
    sum(total_deaths)::BIGINT AS deaths,
    sum(latest.population)::BIGINT AS population,
    sum(total_deaths) * 1000000 / sum(latest.population) AS deaths_per_million
FROM latest
GROUP BY ROLLUP (continent, location)
HAVING count(*) > 0
