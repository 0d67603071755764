SELECT
    date_trunc('month', modifieddate)::DATE AS month,
    count(DISTINCT salesorderid) AS order_cnt,
    sum(orderqty)::BIGINT AS qty_item
FROM order_detail
GROUP BY ALL
