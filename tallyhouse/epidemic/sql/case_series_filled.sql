WITH days AS (
    SELECT * FROM cases QUALIFY row_number() OVER (PARTITION BY location, date ORDER BY reportedat DESC) = 1
),
calendar AS (
    SELECT location, unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date
    FROM days
    GROUP BY location
),
filled AS (
    SELECT
        location, date,
        reportedat IS NOT NULL AS reported,
        last_value(total_cases IGNORE NULLS) OVER so_far AS total_cases,
        last_value(total_deaths IGNORE NULLS) OVER so_far AS total_deaths
    FROM calendar
    LEFT JOIN days USING (location, date)
    WINDOW so_far AS (PARTITION BY location ORDER BY date)
)
SELECT *, total_cases - lag(total_cases) OVER (PARTITION BY location ORDER BY date) AS case_change FROM filled
