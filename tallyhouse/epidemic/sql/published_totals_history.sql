WITH days AS (
    SELECT DISTINCT reportedat::DATE AS as_of FROM cases
), reports AS (
    SELECT *, lead(reportedat) OVER (PARTITION BY location, date ORDER BY reportedat) AS replacedat
    FROM (SELECT DISTINCT * FROM cases)
), judged AS (
    SELECT *, date < as_of AND replacedat IS NULL AS is_final,
        date < as_of AND reportedat::DATE <= as_of AND coalesce(replacedat::DATE > as_of, true) AS is_standing
    FROM reports, days
)
SELECT continent, as_of,
    coalesce(sum(new_cases) FILTER (is_standing), 0)::BIGINT AS known_cases,
    coalesce(sum(new_deaths) FILTER (is_standing), 0)::BIGINT AS known_deaths,
    coalesce(sum(new_cases) FILTER (is_final), 0)::BIGINT AS final_cases,
    coalesce(sum(new_deaths) FILTER (is_final), 0)::BIGINT AS final_deaths
FROM judged
WHERE continent IS NOT NULL
GROUP BY ALL
