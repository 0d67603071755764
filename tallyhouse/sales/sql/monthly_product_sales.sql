SELECT
    date_trunc('month', modifieddate)::DATE AS month,
    productid,
    sum(orderqty)::BIGINT AS qty_item,
    sum(linetotal)::DOUBLE AS total_sales
FROM order_detail
GROUP BY ALL
