WITH days AS (
    SELECT * FROM cases QUALIFY row_number() OVER (PARTITION BY location, date ORDER BY reportedat DESC) = 1
)
SELECT
    today.location, today.date,
    (sum(past.new_cases) FILTER (today.date - past.date < 7))::BIGINT AS cases_7d,
    count(past.new_cases) FILTER (today.date - past.date < 7) AS days_reported,
    (sum(past.new_cases) FILTER (today.date - past.date >= 7))::BIGINT AS cases_prev_7d,
    CASE WHEN today.population > 0 THEN cases_7d * 100000 / today.population END AS incidence,
    CASE WHEN cases_prev_7d > 0 THEN cases_7d / cases_prev_7d - 1 END AS growth
FROM days AS today
JOIN days AS past ON past.location = today.location AND today.date - past.date BETWEEN 0 AND 13
GROUP BY today.location, today.date, today.population
