SELECT
    location, date, new_vaccinations,
    (sum(new_vaccinations) OVER (PARTITION BY location ORDER BY date))::BIGINT AS people_vac
FROM vaccinations
