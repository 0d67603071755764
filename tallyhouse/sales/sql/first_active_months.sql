WITH active AS (
    SELECT DISTINCT customerid, month(modifieddate) AS month
    FROM order_header
    WHERE status = 5 AND year(modifieddate) = 2014
)
SELECT customerid, min(month) AS month FROM active GROUP BY customerid
