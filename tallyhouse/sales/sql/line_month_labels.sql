SELECT salesorderdetailid, strftime(modifieddate, '%b %Y') AS period FROM order_detail
