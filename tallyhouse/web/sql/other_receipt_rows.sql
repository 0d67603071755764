WITH product_rows AS (
    SELECT *, unnest(hit.product) AS item FROM (SELECT * EXCLUDE (hits), unnest(hits) AS hit FROM sessions)
)
SELECT fullvisitorid, visitstarttime, item.v2productname, item.productquantity
FROM product_rows
WHERE hit.ecommerceaction.action_type = '6' AND item.v2productname <> 'Zelvorin Men''s Harbour Pullover'
