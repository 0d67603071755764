WITH stocked AS (
    SELECT month(modifieddate) AS month, year(modifieddate) AS year, productid, sum(stockedqty)::BIGINT AS stock
    FROM work_order
    WHERE year(modifieddate) = 2011
    GROUP BY ALL
),
named AS (
    SELECT name, month, year, sum(stock)::BIGINT AS stock_qty FROM stocked JOIN product USING (productid) GROUP BY ALL
)
SELECT
    *,
    if(stock_prev IS NULL, 0, round((stock_qty - stock_prev) * 100 / nullif(stock_prev, 0) * 10) / 10 + 0.0) AS diff
FROM (SELECT *, lag(stock_qty) OVER (PARTITION BY name ORDER BY month) AS stock_prev FROM named)
ORDER BY name NULLS FIRST, month DESC
