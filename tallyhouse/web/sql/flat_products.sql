WITH product_rows AS (
    SELECT *, unnest(hit.product) AS item FROM (SELECT * EXCLUDE (hits), unnest(hits) AS hit FROM sessions)
)
SELECT fullvisitorid, visitstarttime, date, hit.ecommerceaction.action_type, item.productsku, item.productrevenue
FROM product_rows
