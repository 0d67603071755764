WITH lines AS (
    SELECT line.*, product.name AS product_name, subcategory.*
    FROM order_detail AS line
    LEFT JOIN product ON product.productid = line.productid
    LEFT JOIN subcategory
        ON subcategory.productsubcategoryid = TRY_CAST(product.productsubcategoryid AS DECIMAL(38, 18))
)
SELECT
    modifieddate::DATE AS day,
    name,
    sum(orderqty)::BIGINT AS qty_item,
    sum(linetotal)::DOUBLE AS total_sales,
    sum(unitprice::DECIMAL(28, 4) * orderqty * discountpct)::DOUBLE AS total_cost
FROM lines
LEFT JOIN special_offer USING (specialofferid)
GROUP BY ALL
