WITH judged AS (
    SELECT
        offer.specialofferid,
        line.salesorderdetailid IS NOT NULL
            AND coalesce(line.modifieddate::DATE >= startdate::DATE, true)
            AND coalesce(line.modifieddate::DATE <= enddate::DATE, true) AS in_period,
        line.specialofferid = offer.specialofferid AS carries,
        unitprice::DECIMAL(28, 4) * orderqty * discountpct AS discount
    FROM special_offer AS offer
    LEFT JOIN order_detail AS line ON true
)
SELECT
    specialofferid,
    count(*) FILTER (in_period) AS period_lines,
    count(*) FILTER (in_period AND carries) AS used_lines,
    count(*) FILTER (NOT in_period AND carries) AS stray_lines,
    used_lines / nullif(period_lines, 0) AS uptake,
    (sum(discount) FILTER (carries))::DOUBLE AS total_cost
FROM judged
GROUP BY specialofferid
