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
SELECT
    fullvisitorid, visitstarttime, item.productsku,
    sum(coalesce(item.productquantity, 1))::BIGINT AS quantity,
    sum(coalesce(item.productquantity, 1) * item.productprice) / 1e6 AS cart_value
FROM product_rows AS cart
WHERE hit.ecommerceaction.action_type = '3' AND item.productsku IS NOT NULL AND NOT EXISTS (
    FROM paid
    WHERE paid.fullvisitorid = cart.fullvisitorid
        AND paid.item.productsku = cart.item.productsku
        AND paid.visitstarttime - cart.visitstarttime BETWEEN 0 AND 604800
)
GROUP BY ALL
