WITH lines AS (
    SELECT line.*, product.name AS product_name, subcategory.*
    FROM order_detail AS line
    LEFT JOIN product ON product.productid = line.productid
    LEFT JOIN subcategory
        ON subcategory.productsubcategoryid = TRY_CAST(product.productsubcategoryid AS DECIMAL(38, 18))
),
months AS (
    SELECT unnest(generate_series(date_trunc('month', min(modifieddate)), max(modifieddate), INTERVAL 1 MONTH)) AS month
    FROM order_detail
)
SELECT
    month::DATE AS month,
    name,
    sum(orderqty)::BIGINT AS qty_item,
    sum(linetotal)::DOUBLE AS total_sales,
    count(DISTINCT salesorderid) AS order_cnt
FROM months
JOIN lines ON modifieddate >= month - INTERVAL 11 MONTH AND modifieddate < month + INTERVAL 1 MONTH
GROUP BY ALL
