SELECT salesorderdetailid, salesorderid, productid, orderqty
FROM order_detail
ORDER BY modifieddate DESC, salesorderdetailid
