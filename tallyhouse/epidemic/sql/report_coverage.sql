SELECT
    count(*) AS report_cnt,
    count(new_cases) AS with_cases,
    count(new_deaths) AS with_deaths,
    min(date) AS first_date,
    max(date) AS last_date
FROM cases
WHERE continent IS NOT NULL
