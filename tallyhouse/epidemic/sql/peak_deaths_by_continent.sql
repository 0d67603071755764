SELECT continent, max(total_deaths) AS highest_count
FROM cases
WHERE continent IS NOT NULL
GROUP BY ALL
ORDER BY highest_count DESC NULLS LAST
