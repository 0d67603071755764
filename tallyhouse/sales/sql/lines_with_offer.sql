SELECT salesorderdetailid, line.specialofferid, offer.specialofferid AS matched_offerid, type
FROM order_detail AS line
LEFT JOIN special_offer AS offer ON offer.specialofferid = line.specialofferid
