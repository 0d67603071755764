WITH once AS (
    SELECT * FROM sessions QUALIFY row_number() OVER (PARTITION BY fullvisitorid, visitstarttime) = 1
),
product_rows AS (
    SELECT *, unnest(hit.product) AS item
    FROM (SELECT fullvisitorid, visitstarttime, unnest(hits) AS hit, generate_subscripts(hits, 1) AS hit_no FROM once)
),
paid AS (
    SELECT * FROM product_rows WHERE item.productrevenue IS NOT NULL
)
SELECT fullvisitorid, visitstarttime, 'repeated' AS rule, date FROM sessions GROUP BY ALL HAVING count(*) > 1
UNION ALL
SELECT fullvisitorid, visitstarttime, 'no_hits', date FROM once WHERE coalesce(len(hits), 0) = 0
UNION ALL
SELECT fullvisitorid, visitstarttime, 'pageviews', date
FROM once
WHERE coalesce(totals.pageviews, 0) <> coalesce(len([1 FOR hit IN hits IF hit.type = 'PAGE']), 0)
UNION ALL
SELECT fullvisitorid, visitstarttime, 'bounce', date FROM once WHERE totals.bounces >= 1 AND len(hits) > 1
UNION ALL
SELECT fullvisitorid, visitstarttime, 'revenue_without_transaction', date
FROM once
SEMI JOIN paid USING (fullvisitorid, visitstarttime)
WHERE coalesce(totals.transactions, 0) < 1
UNION ALL
SELECT fullvisitorid, visitstarttime, 'transaction_without_revenue', date
FROM once
ANTI JOIN paid USING (fullvisitorid, visitstarttime)
WHERE totals.transactions >= 1
