SELECT
    date_trunc('month', modifieddate)::DATE AS month,
    productid,
    count(*) AS line_cnt,
    count(DISTINCT salesorderid) AS order_cnt,
    sum(orderqty)::BIGINT AS units,
    sum(linetotal)::DOUBLE AS sales_value
FROM (SELECT DISTINCT * FROM order_detail)
GROUP BY ALL
