WITH sold AS (
    SELECT productid, year(modifieddate) AS year, sum(orderqty) AS q,
        sum(unitprice::DECIMAL(28, 4) * orderqty)::DOUBLE AS g, sum(linetotal) AS v
    FROM order_detail
    WHERE orderqty > 0 AND unitprice > 0 AND linetotal IS NOT NULL
    GROUP BY ALL
), compared AS (
    FROM sold FULL JOIN (SELECT productid, year + 1 AS year, q AS q0, g AS g0, v AS v0 FROM sold) USING (productid, year)
)
SELECT subcategory.productsubcategoryid, year,
    coalesce(sum(v0), 0)::DOUBLE AS prev_value,
    coalesce(sum(v0) FILTER (q IS NOT NULL), 0)::DOUBLE AS after_lost,
    coalesce(sum(v0::DOUBLE * q / q0), 0) AS after_volume,
    coalesce(sum(v0::DOUBLE * g / g0), 0) AS after_price,
    coalesce(sum(v) FILTER (q0 IS NOT NULL), 0)::DOUBLE AS after_discount,
    coalesce(sum(v), 0)::DOUBLE AS sales_value
FROM compared
LEFT JOIN product USING (productid)
LEFT JOIN subcategory ON subcategory.productsubcategoryid = TRY_CAST(product.productsubcategoryid AS DECIMAL(38, 18))
WHERE year > (SELECT min(year) FROM sold) AND year <= (SELECT max(year) FROM sold)
GROUP BY ALL
