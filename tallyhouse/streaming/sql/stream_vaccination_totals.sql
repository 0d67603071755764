WITH doses AS (
    SELECT * FROM vaccinations QUALIFY row_number() OVER (PARTITION BY location, date ORDER BY reportedat DESC) = 1
)
SELECT
    location, date, new_vaccinations,
    (sum(new_vaccinations) OVER (PARTITION BY location ORDER BY date))::BIGINT AS people_vac
FROM doses
