WITH once AS (
    SELECT * FROM sessions QUALIFY row_number() OVER (PARTITION BY fullvisitorid, visitstarttime) = 1
),
product_rows AS (
    SELECT *, unnest(hit.product) AS item
    FROM (SELECT fullvisitorid, visitstarttime, unnest(hits) AS hit, generate_subscripts(hits, 1) AS hit_no FROM once)
),
valued AS (
    SELECT once.* EXCLUDE (hits), revenue
    FROM once
    LEFT JOIN (
        SELECT fullvisitorid, visitstarttime, sum(item.productrevenue) / 1e6 AS revenue FROM product_rows GROUP BY ALL
    ) USING (fullvisitorid, visitstarttime)
)
SELECT
    date[:6] AS month,
    if(revenue IS NULL, 'no_purchase', 'purchase') AS segment,
    count(*) AS session_cnt,
    count(DISTINCT fullvisitorid) AS visitor_cnt,
    sum(totals.pageviews) / visitor_cnt AS pageviews_per_visitor,
    sum(totals.transactions) / visitor_cnt AS transactions_per_visitor,
    sum(revenue) / session_cnt AS revenue_per_session
FROM valued
GROUP BY month, segment
