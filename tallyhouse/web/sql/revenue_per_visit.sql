WITH product_rows AS (
    SELECT *, unnest(hit.product) AS item FROM (SELECT * EXCLUDE (hits), unnest(hits) AS hit FROM sessions)
),
paid AS (
    SELECT * FROM product_rows WHERE item.productrevenue IS NOT NULL
)
SELECT
    date[:6] AS month,
    sum(item.productrevenue) / nullif(sum(totals.visits), 0) / 1e6 AS avg_revenue_by_user_per_visit
FROM paid
WHERE date BETWEEN '20170701' AND '20170731'
GROUP BY ALL
