SELECT salesorderdetailid, strftime(modifieddate, '%Y') AS year FROM order_detail
