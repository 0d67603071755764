SELECT vendorid, count(*) AS order_cnt, sum(totaldue)::DOUBLE AS value
FROM (FROM purchase_order QUALIFY row_number() OVER (PARTITION BY purchaseorderid ORDER BY revisionnumber DESC) = 1)
WHERE status = 1
GROUP BY vendorid
