WITH product_rows AS (
    SELECT *, unnest(hit.product) AS item FROM (SELECT * EXCLUDE (hits), unnest(hits) AS hit FROM sessions)
),
paid AS (
    SELECT * FROM product_rows WHERE item.productrevenue IS NOT NULL
)
SELECT
    type_time,
    if(type_time = 'Week', strftime(strptime(date, '%Y%m%d'), '%Y%W'), date[:6]) AS time,
    trafficsource.source,
    sum(item.productrevenue) / 1e6 AS revenue
FROM paid, (VALUES ('Month'), ('Week')) AS grains (type_time)
WHERE date BETWEEN '20170601' AND '20170630'
GROUP BY ALL
