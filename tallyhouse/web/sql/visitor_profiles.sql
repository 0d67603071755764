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
),
numbered AS (
    SELECT
        *,
        strptime(date, '%Y%m%d')::DATE AS day,
        row_number() OVER (PARTITION BY fullvisitorid ORDER BY visitstarttime) AS number
    FROM valued
)
SELECT
    fullvisitorid,
    first(day ORDER BY number) AS first_day,
    last(day ORDER BY number) AS last_day,
    max(trafficsource.source) FILTER (number = 1) AS first_source,
    count(*) AS session_cnt,
    sum(totals.pageviews)::BIGINT AS pageviews,
    sum(revenue) AS revenue,
    min(number) FILTER (revenue IS NOT NULL) AS sessions_to_purchase,
    arg_min(day, number) FILTER (revenue IS NOT NULL) - first_day AS days_to_purchase
FROM numbered
GROUP BY fullvisitorid
