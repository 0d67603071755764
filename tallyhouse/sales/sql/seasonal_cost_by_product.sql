SELECT
    strftime(modifieddate, '%Y') AS year,
    productid,
    sum(unitprice::DECIMAL(28, 4) * orderqty * discountpct)::DOUBLE AS total_cost
FROM order_detail
JOIN special_offer USING (specialofferid)
WHERE contains(type, 'Seasonal Discount')
GROUP BY ALL
