SELECT 'repeated_line' AS rule, salesorderdetailid AS record_id FROM order_detail GROUP BY ALL HAVING count(*) > 1
UNION
SELECT 'no_header', salesorderdetailid FROM order_detail ANTI JOIN order_header USING (salesorderid)
UNION
SELECT 'no_product', salesorderdetailid FROM order_detail ANTI JOIN product USING (productid)
UNION
SELECT 'no_offer', salesorderdetailid FROM order_detail ANTI JOIN special_offer USING (specialofferid)
UNION
SELECT 'bad_quantity', salesorderdetailid FROM order_detail WHERE orderqty < 1
UNION
SELECT 'bad_linetotal', salesorderdetailid
FROM order_detail
JOIN special_offer USING (specialofferid)
WHERE abs(linetotal - unitprice::DECIMAL(28, 4) * orderqty * (1 - discountpct)) > 0.01
UNION
SELECT 'no_lines', salesorderid FROM order_header ANTI JOIN order_detail USING (salesorderid)
UNION
SELECT 'bad_subtotal', salesorderid
FROM order_header
JOIN (SELECT DISTINCT * FROM order_detail) USING (salesorderid)
GROUP BY salesorderid, subtotal
HAVING abs(subtotal - sum(linetotal)) > 0.01
UNION
SELECT 'no_subcategory', productid
FROM product
ANTI JOIN subcategory ON subcategory.productsubcategoryid = TRY_CAST(product.productsubcategoryid AS DECIMAL(38, 18))
