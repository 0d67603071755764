WITH active AS (
    SELECT DISTINCT customerid, month(modifieddate) AS month
    FROM order_header
    WHERE status = 5 AND year(modifieddate) = 2014
)
SELECT active.*, month_join, 'M - ' || (month - month_join) AS month_diff
FROM active
LEFT JOIN (SELECT customerid, min(month) AS month_join FROM active GROUP BY ALL) USING (customerid)
