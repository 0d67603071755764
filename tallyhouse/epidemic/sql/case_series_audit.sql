WITH days AS (
    SELECT * FROM cases QUALIFY row_number() OVER (PARTITION BY location, date ORDER BY reportedat DESC) = 1
),
revised AS (
    SELECT location, date FROM cases GROUP BY ALL HAVING count(DISTINCT reportedat) > 1
),
paired AS (
    SELECT DISTINCT location, date FROM vaccinations
)
SELECT
    today.location,
    count(*) AS day_cnt,
    max(today.date) - min(today.date) + 1 - count(*) AS missing_days,
    count(revised.date) AS revised_days,
    count(*) FILTER (today.total_cases < yesterday.total_cases) AS falling_days,
    count(*) FILTER (today.new_cases <> today.total_cases - yesterday.total_cases) AS mismatched_days,
    count(*) FILTER (paired.date IS NULL) AS unpaired_days
FROM days AS today
LEFT JOIN days AS yesterday ON yesterday.location = today.location AND yesterday.date = today.date - 1
LEFT JOIN revised ON revised.location = today.location AND revised.date = today.date
LEFT JOIN paired ON paired.location = today.location AND paired.date = today.date
GROUP BY today.location
