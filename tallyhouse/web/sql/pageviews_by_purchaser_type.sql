WITH product_rows AS (
    SELECT *, unnest(hit.product) AS item FROM (SELECT * EXCLUDE (hits), unnest(hits) AS hit FROM sessions)
),
sides AS (
    SELECT *, item.productrevenue IS NOT NULL AS buying, totals.transactions IS NULL AS browsing
    FROM product_rows
    WHERE date BETWEEN '20170601' AND '20170731'
)
SELECT
    min(date[:6]) FILTER (buying) AS month,
    sum(totals.pageviews) FILTER (buying) / count(DISTINCT fullvisitorid) FILTER (buying) AS avg_pageviews_purchase,
    sum(totals.pageviews) FILTER (browsing) / count(DISTINCT fullvisitorid) FILTER (browsing)
        AS avg_pageviews_non_purchase
FROM sides
WHERE buying OR browsing
GROUP BY date[:6]
ORDER BY month NULLS FIRST
