WITH days AS (
    SELECT * FROM cases QUALIFY row_number() OVER (PARTITION BY location, date ORDER BY reportedat DESC) = 1
),
doses AS (
    SELECT * FROM vaccinations QUALIFY row_number() OVER (PARTITION BY location, date ORDER BY reportedat DESC) = 1
),
outcomes AS (
    SELECT
        today.*,
        later.new_deaths AS later_deaths,
        (
            SELECT coalesce(sum(new_vaccinations), 0)
            FROM doses
            WHERE doses.location = today.location AND doses.date <= today.date
        ) AS given
    FROM days AS today
    JOIN days AS later ON later.location = today.location AND later.date = today.date + 14
)
SELECT
    continent,
    coalesce(list_max([step FOR step IN range(0, 101, 10) IF step * population <= given * 100]), 0) AS band,
    count(*) AS day_cnt,
    sum(new_cases)::BIGINT AS case_cnt,
    sum(later_deaths)::BIGINT AS death_cnt,
    death_cnt * 100 / nullif(case_cnt, 0) AS death_perc
FROM outcomes
WHERE continent IS NOT NULL AND new_cases IS NOT NULL AND population > 0 AND later_deaths IS NOT NULL
GROUP BY continent, band
