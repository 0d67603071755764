SELECT year(modifieddate) AS year, status, count(DISTINCT purchaseorderid) AS order_cnt, sum(totaldue)::DOUBLE AS value
FROM purchase_order
WHERE status = 1 AND modifieddate >= '2014-01-01' AND modifieddate < '2015-01-01'
GROUP BY ALL
