WITH product_rows AS (
    SELECT *, unnest(hit.product) AS item FROM (SELECT * EXCLUDE (hits), unnest(hits) AS hit FROM sessions)
),
paid AS (
    SELECT * FROM product_rows WHERE item.productrevenue IS NOT NULL
)
SELECT fullvisitorid, visitstarttime, item.v2productname, item.productquantity, item.productrevenue
FROM paid
QUALIFY bool_or(item.v2productname = 'Zelvorin Men''s Harbour Pullover' AND totals.transactions >= 1)
    OVER (PARTITION BY fullvisitorid)
