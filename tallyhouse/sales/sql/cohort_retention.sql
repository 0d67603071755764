WITH active AS (
    SELECT DISTINCT customerid, month(modifieddate) AS month
    FROM order_header
    WHERE status = 5 AND year(modifieddate) = 2014
),
cohorts AS (
    SELECT customerid, min(month) AS month_join FROM active GROUP BY ALL
)
SELECT month_join, 'M - ' || (month - month_join) AS month_diff, count(active.customerid) AS customer_cnt
FROM active
LEFT JOIN cohorts ON cohorts.customerid = active.customerid
GROUP BY ALL
ORDER BY month_join NULLS FIRST, month_diff
