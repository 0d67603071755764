WITH product_rows AS (
    SELECT *, unnest(hit.product) AS item FROM (SELECT * EXCLUDE (hits), unnest(hits) AS hit FROM sessions)
),
stages AS (
    SELECT date[:6] AS month, hit.ecommerceaction.action_type AS stage, count(item.productsku) AS skus
    FROM product_rows
    WHERE date BETWEEN '20170101' AND '20170331' AND (stage <> '6' OR item.productrevenue IS NOT NULL)
    GROUP BY ALL
)
SELECT
    month,
    max(skus) FILTER (stage = '2') AS num_product_view,
    max(skus) FILTER (stage = '3') AS num_addtocart,
    max(skus) FILTER (stage = '6') AS num_purchase,
    round(num_addtocart * 100 / nullif(num_product_view, 0) * 100) / 100 AS addtocart_rate,
    round(num_purchase * 100 / nullif(num_product_view, 0) * 100) / 100 AS purchase_rate
FROM stages
GROUP BY month
HAVING num_product_view IS NOT NULL
ORDER BY month
