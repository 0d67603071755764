WITH stocked AS (
    SELECT month(modifieddate) AS month, year(modifieddate) AS year, productid, sum(stockedqty)::BIGINT AS stock
    FROM work_order
    WHERE year(modifieddate) = 2011
    GROUP BY ALL
)
SELECT
    month, year, productid,
    stock AS stock_qty,
    lag(stock) OVER (PARTITION BY productid ORDER BY month) AS stock_prev,
    if(stock_prev IS NULL, 0, round((stock - stock_prev) * 100 / nullif(stock_prev, 0) * 10) / 10 + 0.0) AS diff
FROM stocked
