WITH product_rows AS (
    SELECT *, unnest(hit.product) AS item FROM (SELECT * EXCLUDE (hits), unnest(hits) AS hit FROM sessions)
),
paid AS (
    SELECT * FROM product_rows WHERE item.productrevenue IS NOT NULL
),
buyers AS (
    SELECT DISTINCT fullvisitorid, item.v2productname AS anchor FROM paid WHERE totals.transactions >= 1
),
pairs AS (
    SELECT
        anchor,
        item.v2productname AS other_product,
        sum(item.productquantity)::BIGINT AS quantity,
        count(DISTINCT fullvisitorid) AS buyer_cnt
    FROM buyers
    JOIN paid USING (fullvisitorid)
    WHERE item.v2productname <> anchor
    GROUP BY ALL
)
SELECT *, row_number() OVER (PARTITION BY anchor ORDER BY quantity DESC NULLS LAST, other_product) AS rk
FROM pairs
QUALIFY rk <= 5
