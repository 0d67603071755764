WITH days AS (
    SELECT * FROM cases QUALIFY row_number() OVER (PARTITION BY location, date ORDER BY reportedat DESC) = 1
)
SELECT
    infected.location,
    died.date - infected.date AS lag_days,
    count(*) AS pair_cnt,
    CASE
        WHEN count(DISTINCT infected.new_cases) > 1 AND count(DISTINCT died.new_deaths) > 1
        THEN corr(infected.new_cases, died.new_deaths)
    END AS correlation
FROM (FROM days WHERE continent IS NOT NULL AND new_cases IS NOT NULL) AS infected
JOIN (FROM days WHERE continent IS NOT NULL AND new_deaths IS NOT NULL) AS died
    ON died.location = infected.location AND died.date - infected.date BETWEEN 0 AND 28
GROUP BY ALL
HAVING count(*) >= 30
