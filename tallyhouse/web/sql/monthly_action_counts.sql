WITH product_rows AS (
    SELECT *, unnest(hit.product) AS item FROM (SELECT * EXCLUDE (hits), unnest(hits) AS hit FROM sessions)
)
SELECT date[:6] AS month, hit.ecommerceaction.action_type, count(*) AS row_cnt, count(item.productsku) AS sku_cnt
FROM product_rows
GROUP BY ALL
