WITH RECURSIVE product_rows AS (
    SELECT *, unnest(hit.product) AS item FROM (SELECT * EXCLUDE (hits), unnest(hits) AS hit FROM sessions)
),
bought AS (
    SELECT DISTINCT fullvisitorid, item.v2productname AS product_name
    FROM product_rows
    WHERE item.productrevenue IS NOT NULL AND item.v2productname IS NOT NULL
),
reached (product_name, hops) USING KEY (product_name) AS (
    SELECT 'Zelvorin Men''s Harbour Pullover', 0::BIGINT
    UNION ALL
    SELECT DISTINCT other.product_name, reached.hops + 1
    FROM reached
    JOIN bought ON bought.product_name = reached.product_name
    JOIN bought AS other ON other.fullvisitorid = bought.fullvisitorid
    WHERE other.product_name NOT IN (SELECT product_name FROM recurring.reached)
)
SELECT product_name, hops, count(*) AS buyer_cnt FROM reached JOIN bought USING (product_name) GROUP BY ALL
