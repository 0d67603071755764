WITH lines AS (
    SELECT line.*, product.name AS product_name, subcategory.*
    FROM order_detail AS line
    LEFT JOIN product ON product.productid = line.productid
    LEFT JOIN subcategory
        ON subcategory.productsubcategoryid = TRY_CAST(product.productsubcategoryid AS DECIMAL(38, 18))
)
SELECT
    year(modifieddate) AS year,
    CASE grouping(productcategoryid, productsubcategoryid, productid)
        WHEN 0 THEN 'product' WHEN 1 THEN 'subcategory' WHEN 3 THEN 'category' ELSE 'total'
    END AS level,
    productcategoryid, productsubcategoryid, productid,
    sum(orderqty)::BIGINT AS units,
    sum(linetotal)::DOUBLE AS sales_value,
    count(DISTINCT salesorderid) AS order_cnt
FROM lines
GROUP BY year(modifieddate), ROLLUP (productcategoryid, productsubcategoryid, productid)
