WITH baskets AS (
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
total AS (
    SELECT count(DISTINCT salesorderid) AS n FROM order_detail
)
SELECT
    productid, other_productid, pair_cnt,
    pair_cnt / n AS support,
    pair_cnt / holding AS confidence,
    confidence / (other_holding / n) AS lift
FROM pairs, total
