SELECT productid, product.productsubcategoryid AS written_id, subcategory.productsubcategoryid, subcategory.name
FROM product
LEFT JOIN subcategory ON subcategory.productsubcategoryid = TRY_CAST(product.productsubcategoryid AS DECIMAL(38, 18))
