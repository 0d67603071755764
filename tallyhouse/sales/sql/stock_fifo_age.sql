WITH stocked AS (
    SELECT productid, day AS stocked_on, row_number() OVER (PARTITION BY productid ORDER BY day) AS unit
    FROM (
        SELECT productid, modifieddate::DATE AS day, unnest(range(stockedqty))
        FROM (SELECT DISTINCT * FROM work_order WHERE stockedqty > 0)
    )
),
sold AS (
    SELECT productid, day AS sold_on, row_number() OVER (PARTITION BY productid ORDER BY day) AS unit
    FROM (
        SELECT productid, modifieddate::DATE AS day, unnest(range(orderqty))
        FROM (SELECT DISTINCT * FROM order_detail WHERE orderqty > 0)
    )
)
SELECT
    productid,
    count(sold_on - stocked_on) AS matched_units,
    count(*) FILTER (sold_on < stocked_on) AS backordered_units,
    count(*) FILTER (sold_on IS NULL) AS unsold_units,
    count(*) FILTER (stocked_on IS NULL) AS uncovered_units,
    avg(sold_on - stocked_on) AS avg_age_days,
    max(sold_on - stocked_on) AS max_age_days
FROM stocked
FULL JOIN sold USING (productid, unit)
GROUP BY productid
