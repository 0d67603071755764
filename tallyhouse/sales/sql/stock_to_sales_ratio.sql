WITH sold AS (
    SELECT month(modifieddate) AS month, year(modifieddate) AS year, productid, sum(orderqty)::BIGINT AS sales
    FROM order_detail
    WHERE year(modifieddate) = 2011
    GROUP BY ALL
),
stocked AS (
    SELECT month(modifieddate) AS month, year(modifieddate) AS year, productid, sum(stockedqty)::BIGINT AS stock
    FROM work_order
    WHERE year(modifieddate) = 2011
    GROUP BY ALL
)
SELECT stocked.* EXCLUDE (stock), name, sales, stock, round(stock / nullif(sales, 0) * 10) / 10 + 0.0 AS ratio
FROM sold
LEFT JOIN stocked ON stocked.productid = sold.productid AND stocked.month = sold.month
LEFT JOIN product ON product.productid = sold.productid
ORDER BY stocked.month DESC NULLS LAST, ratio DESC NULLS LAST
