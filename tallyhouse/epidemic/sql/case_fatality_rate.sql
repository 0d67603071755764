SELECT
    location, date, total_cases, total_deaths,
    round(total_deaths / nullif(total_cases, 0) * 10000) / 10000 * 100 + 0.0 AS death_perc
FROM cases
WHERE contains(location, 'States')
ORDER BY location, date
