WITH active AS (
    SELECT DISTINCT customerid, month(modifieddate) AS month
    FROM order_header
    WHERE status = 5 AND year(modifieddate) = 2014
)
SELECT *, row_number() OVER (PARTITION BY customerid ORDER BY month) AS month_no FROM active
