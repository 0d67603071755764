WITH lines AS (
    SELECT line.*, product.name AS product_name, subcategory.*
    FROM order_detail AS line
    LEFT JOIN product ON product.productid = line.productid
    LEFT JOIN subcategory
        ON subcategory.productsubcategoryid = TRY_CAST(product.productsubcategoryid AS DECIMAL(38, 18))
)
SELECT
    strftime(modifieddate, '%b %Y') AS period,
    name,
    sum(orderqty)::BIGINT AS qty_item,
    sum(linetotal)::DOUBLE AS total_sales,
    count(DISTINCT salesorderid) AS order_cnt
FROM lines
GROUP BY ALL
ORDER BY period DESC, name NULLS FIRST
