WITH lines AS (
    SELECT line.*, product.name AS product_name, subcategory.*
    FROM order_detail AS line
    LEFT JOIN product ON product.productid = line.productid
    LEFT JOIN subcategory
        ON subcategory.productsubcategoryid = TRY_CAST(product.productsubcategoryid AS DECIMAL(38, 18))
)
SELECT
    salesorderdetailid, salesorderid, productid, specialofferid, orderqty,
    unitprice::DOUBLE AS unitprice,
    linetotal::DOUBLE AS linetotal,
    lines.modifieddate, customerid, territoryid, status, product_name,
    name AS subcategory_name,
    type AS offer_type,
    (lines.unitprice::DECIMAL(28, 4) * orderqty * discountpct)::DOUBLE AS discount_amount
FROM lines
LEFT JOIN order_header USING (salesorderid)
LEFT JOIN special_offer USING (specialofferid)
