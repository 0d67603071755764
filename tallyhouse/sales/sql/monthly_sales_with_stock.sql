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
SELECT sold.*, stock FROM sold LEFT JOIN stocked USING (month, year, productid)
