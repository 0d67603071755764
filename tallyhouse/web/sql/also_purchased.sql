WITH product_rows AS (
    SELECT *, unnest(hit.product) AS item FROM (SELECT * EXCLUDE (hits), unnest(hits) AS hit FROM sessions)
),
paid AS (
    SELECT * FROM product_rows WHERE item.productrevenue IS NOT NULL
),
of_buyers AS (
    SELECT item, item.v2productname = 'Zelvorin Men''s Harbour Pullover' AS is_anchor
    FROM paid
    WHERE date BETWEEN '20170701' AND '20170731'
    QUALIFY bool_or(is_anchor AND totals.transactions >= 1) OVER (PARTITION BY fullvisitorid)
)
SELECT item.v2productname AS other_purchased_products, sum(item.productquantity)::BIGINT AS quantity
FROM of_buyers
WHERE NOT is_anchor
GROUP BY ALL
ORDER BY quantity DESC NULLS LAST
