SELECT *, dense_rank() OVER (PARTITION BY year ORDER BY qty_item DESC) AS rk
FROM (SELECT year(modifieddate) AS year, productid, sum(orderqty)::BIGINT AS qty_item FROM order_detail GROUP BY ALL)
QUALIFY rk <= 3
