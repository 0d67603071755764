WITH product_rows AS (
    SELECT *, unnest(hit.product) AS item FROM (SELECT * EXCLUDE (hits), unnest(hits) AS hit FROM sessions)
)
SELECT
    strptime(date, '%Y%m%d')::DATE - days_before::INTEGER AS window_start,
    trafficsource.source,
    count(*) AS paid_row_cnt,
    sum(item.productrevenue) / 1e6 AS revenue
FROM product_rows, range(7) AS offsets (days_before)
WHERE item.productrevenue IS NOT NULL
GROUP BY ALL
