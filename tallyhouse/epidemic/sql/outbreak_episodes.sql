WITH days AS (
    SELECT * FROM cases QUALIFY row_number() OVER (PARTITION BY location, date ORDER BY reportedat DESC) = 1
),
weekly AS (
    SELECT
        *,
        row_number() OVER in_time AS number,
        coalesce(sum(new_cases) OVER (in_time RANGE INTERVAL 6 DAY PRECEDING), 0)::BIGINT AS cases_7d
    FROM days
    WINDOW in_time AS (PARTITION BY location ORDER BY date)
),
high AS (
    SELECT *, number - row_number() OVER (PARTITION BY location ORDER BY date) AS episode
    FROM weekly
    WHERE population > 0 AND cases_7d * 1000 >= population
)
SELECT
    location,
    min(date) AS start_date,
    max(date) AS end_date,
    count(*) AS day_cnt,
    sum(coalesce(new_cases, 0))::BIGINT AS episode_cases,
    max(cases_7d) AS peak_cases_7d,
    first(date ORDER BY cases_7d DESC, date) AS peak_date
FROM high
GROUP BY location, episode
HAVING count(*) >= 7
