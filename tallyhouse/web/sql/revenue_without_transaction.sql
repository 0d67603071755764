WITH product_rows AS (
    SELECT *, unnest(hit.product) AS item FROM (SELECT * EXCLUDE (hits), unnest(hits) AS hit FROM sessions)
)
SELECT fullvisitorid, visitstarttime, item.productsku, item.productrevenue
FROM product_rows
WHERE item.productrevenue IS NOT NULL AND totals.transactions IS NULL
