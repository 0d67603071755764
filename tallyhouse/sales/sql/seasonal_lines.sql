SELECT salesorderdetailid, specialofferid, type
FROM order_detail
JOIN special_offer USING (specialofferid)
WHERE contains(type, 'Seasonal Discount')
