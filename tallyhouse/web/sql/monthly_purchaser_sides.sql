WITH product_rows AS (
    SELECT *, unnest(hit.product) AS item FROM (SELECT * EXCLUDE (hits), unnest(hits) AS hit FROM sessions)
)
SELECT
    date[:6] AS month,
    nullif(count(DISTINCT fullvisitorid) FILTER (item.productrevenue IS NOT NULL), 0) AS purchasers,
    nullif(count(DISTINCT fullvisitorid) FILTER (totals.transactions IS NULL), 0) AS non_purchasers
FROM product_rows
WHERE item.productrevenue IS NOT NULL OR totals.transactions IS NULL
GROUP BY ALL
