SELECT salesorderid, year(modifieddate) AS year, month(modifieddate) AS month FROM order_header
