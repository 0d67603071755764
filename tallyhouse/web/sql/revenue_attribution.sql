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
touches AS (
    SELECT
        touch.trafficsource.source,
        sale.revenue,
        count(*) OVER same_sale AS touch_cnt,
        row_number() OVER (same_sale ORDER BY touch.visitstarttime) AS from_start,
        row_number() OVER (
            same_sale ORDER BY touch.trafficsource.source IS NOT DISTINCT FROM '(direct)', touch.visitstarttime DESC
        ) AS from_end
    FROM valued AS sale
    JOIN valued AS touch
        ON touch.fullvisitorid = sale.fullvisitorid AND sale.visitstarttime - touch.visitstarttime BETWEEN 0 AND 2592000
    WHERE sale.revenue IS NOT NULL
    WINDOW same_sale AS (PARTITION BY sale.fullvisitorid, sale.visitstarttime)
)
SELECT
    source,
    sum(if(from_start = 1, revenue, 0)) AS first_touch,
    sum(if(from_end = 1, revenue, 0)) AS last_non_direct,
    sum(revenue / touch_cnt) AS linear
FROM touches
GROUP BY source
