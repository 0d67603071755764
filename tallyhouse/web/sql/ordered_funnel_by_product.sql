WITH once AS (
    SELECT * FROM sessions QUALIFY row_number() OVER (PARTITION BY fullvisitorid, visitstarttime) = 1
),
product_rows AS (
    SELECT *, unnest(hit.product) AS item
    FROM (SELECT fullvisitorid, visitstarttime, unnest(hits) AS hit, generate_subscripts(hits, 1) AS hit_no FROM once)
),
steps AS (
    SELECT
        fullvisitorid || '@' || visitstarttime AS visit,
        item.productsku, item.productrevenue, hit_no, hit.ecommerceaction.action_type
    FROM product_rows
    WHERE item.productsku IS NOT NULL
)
SELECT
    viewed.productsku,
    count(DISTINCT viewed.visit) AS viewed_cnt,
    count(DISTINCT added.visit) AS carted_cnt,
    count(DISTINCT bought.visit) AS purchased_cnt
FROM (FROM steps WHERE action_type = '2') AS viewed
LEFT JOIN (FROM steps WHERE action_type = '3') AS added
    ON added.visit = viewed.visit AND added.productsku = viewed.productsku AND added.hit_no > viewed.hit_no
LEFT JOIN (FROM steps WHERE action_type = '6' AND productrevenue IS NOT NULL) AS bought
    ON bought.visit = added.visit AND bought.productsku = added.productsku AND bought.hit_no > added.hit_no
GROUP BY ALL
