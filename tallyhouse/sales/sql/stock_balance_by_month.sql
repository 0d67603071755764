WITH movements AS (
    SELECT productid, date_trunc('month', modifieddate) AS month, stockedqty AS made, 0 AS taken
    FROM (SELECT DISTINCT * FROM work_order)
    UNION ALL
    SELECT productid, date_trunc('month', modifieddate), 0, orderqty FROM (SELECT DISTINCT * FROM order_detail)
),
months AS (
    SELECT productid, unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS month
    FROM movements
    GROUP BY productid
),
monthly AS (
    SELECT
        productid,
        month::DATE AS month,
        coalesce(sum(made), 0)::BIGINT AS stocked,
        coalesce(sum(taken), 0)::BIGINT AS sold
    FROM months
    LEFT JOIN movements USING (productid, month)
    GROUP BY ALL
)
SELECT *, (sum(stocked - sold) OVER (PARTITION BY productid ORDER BY month))::BIGINT AS balance
FROM monthly
