SELECT * REPLACE (unitprice::DOUBLE AS unitprice, linetotal::DOUBLE AS linetotal) FROM order_detail
