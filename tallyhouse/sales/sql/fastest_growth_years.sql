WITH lines AS (
    SELECT line.*, product.name AS product_name, subcategory.*
    FROM order_detail AS line
    LEFT JOIN product ON product.productid = line.productid
    LEFT JOIN subcategory
        ON subcategory.productsubcategoryid = TRY_CAST(product.productsubcategoryid AS DECIMAL(38, 18))
),
yearly AS (
    SELECT year(modifieddate) AS year, name, sum(orderqty)::BIGINT AS qty_item FROM lines GROUP BY ALL
),
growth AS (
    SELECT *, round((qty_item / nullif(prev_qty, 0) - 1) * 100) / 100 + 0.0 AS qty_diff
    FROM (SELECT *, lag(qty_item) OVER (PARTITION BY name ORDER BY year) AS prev_qty FROM yearly)
)
SELECT *, dense_rank() OVER (ORDER BY qty_diff DESC NULLS LAST) AS rk FROM growth QUALIFY rk <= 3
