WITH days AS (
    SELECT * FROM cases QUALIFY row_number() OVER (PARTITION BY location, date ORDER BY reportedat DESC) = 1
)
SELECT
    location,
    date_trunc('month', date)::DATE AS month,
    count(*) AS day_cnt,
    exp(regr_intercept(ln(new_cases), day(date) - 1)) AS start_level,
    exp(regr_slope(ln(new_cases), day(date) - 1)) AS daily_factor
FROM days
WHERE new_cases > 0
GROUP BY ALL
HAVING count(*) >= 10
