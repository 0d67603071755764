WITH RECURSIVE baskets AS (
    SELECT *, count(*) OVER (PARTITION BY productid) AS holding
    FROM (SELECT DISTINCT salesorderid, productid FROM order_detail)
),
pairs AS (
    SELECT a.productid, b.productid AS other_productid, a.holding, b.holding AS other_holding, count(*) AS pair_cnt
    FROM baskets AS a
    JOIN baskets AS b ON a.salesorderid = b.salesorderid AND a.productid <> b.productid
    GROUP BY ALL
    HAVING count(*) >= 3
),
links AS (
    SELECT productid, other_productid FROM pairs WHERE 5 * pair_cnt >= holding + other_holding - pair_cnt
),
connected AS (
    SELECT DISTINCT productid, productid AS reached FROM order_detail
    UNION
    SELECT connected.productid, links.other_productid FROM connected JOIN links ON links.productid = connected.reached
)
SELECT
    productid,
    min(reached) AS group_id,
    count(*) AS group_size,
    (SELECT count(*) FROM links WHERE links.productid = connected.productid) AS link_cnt
FROM connected
GROUP BY productid
