SELECT salesorderid, salesorderdetailid, orderqty, territoryid
FROM order_detail
LEFT JOIN order_header USING (salesorderid)
