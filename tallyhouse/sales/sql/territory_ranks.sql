WITH territories AS (
    SELECT strftime(line.modifieddate, '%Y') AS year, header.territoryid, sum(line.orderqty)::BIGINT AS order_cnt
    FROM order_detail AS line
    LEFT JOIN order_header AS header ON header.salesorderid = line.salesorderid
    GROUP BY ALL
)
SELECT *, dense_rank() OVER (PARTITION BY year ORDER BY order_cnt DESC) AS rk FROM territories
