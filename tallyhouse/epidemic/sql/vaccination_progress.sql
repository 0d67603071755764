SELECT
    continent, location, date, population, new_vaccinations,
    (sum(new_vaccinations) OVER (PARTITION BY location ORDER BY date))::BIGINT AS people_vac,
    people_vac / nullif(population, 0) * 100 AS people_vac_perc
FROM cases
JOIN vaccinations USING (location, date)
WHERE continent IS NOT NULL
