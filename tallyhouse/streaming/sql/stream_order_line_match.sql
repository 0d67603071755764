SELECT DISTINCT
    salesorderdetailid, salesorderid, productid, orderqty, order_detail.modifieddate, customerid, territoryid, status
FROM order_detail
JOIN order_header USING (salesorderid)
