SELECT continent, location, date, population, new_vaccinations
FROM cases
JOIN vaccinations USING (location, date)
WHERE continent IS NOT NULL
