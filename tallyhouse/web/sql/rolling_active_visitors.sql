WITH visits AS (
    SELECT *, min(seen) OVER (PARTITION BY fullvisitorid) AS first_seen
    FROM (SELECT DISTINCT fullvisitorid, strptime(date, '%Y%m%d')::DATE AS seen FROM sessions)
),
days AS (
    SELECT unnest(generate_series(min(seen), max(seen), INTERVAL 1 DAY))::DATE AS day FROM visits
)
SELECT
    day,
    count(DISTINCT fullvisitorid) FILTER (seen = day) AS active_1d,
    count(DISTINCT fullvisitorid) FILTER (seen > day - 7) AS active_7d,
    count(DISTINCT fullvisitorid) AS active_28d,
    count(DISTINCT fullvisitorid) FILTER (first_seen = day) AS new_visitors
FROM days
LEFT JOIN visits ON seen BETWEEN day - 27 AND day
GROUP BY day
