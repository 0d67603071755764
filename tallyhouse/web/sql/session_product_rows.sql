WITH hit_rows AS (
    SELECT fullvisitorid, visitstarttime, date, unnest(hits) AS hit, generate_subscripts(hits, 1) AS hit_no
    FROM sessions
)
SELECT
    fullvisitorid, visitstarttime,
    strptime(date, '%Y%m%d')::DATE AS day,
    hit_no, product_no, hit.ecommerceaction.action_type,
    item.productsku, item.v2productname, item.productquantity, item.productrevenue
FROM (SELECT *, unnest(hit.product) AS item, generate_subscripts(hit.product, 1) AS product_no FROM hit_rows)
