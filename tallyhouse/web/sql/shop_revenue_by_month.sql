WITH product_rows AS (
    SELECT *, unnest(hit.product) AS item FROM (SELECT * EXCLUDE (hits), unnest(hits) AS hit FROM sessions)
),
paid AS (
    SELECT * FROM product_rows WHERE item.productrevenue IS NOT NULL
)
SELECT 'Month' AS type_time, date[:6] AS time, sum(item.productrevenue) / 1e6 AS revenue FROM paid GROUP BY ALL
