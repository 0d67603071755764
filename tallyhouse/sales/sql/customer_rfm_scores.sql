WITH shipped AS (
    SELECT * FROM order_header WHERE status = 5 AND customerid IS NOT NULL
),
customers AS (
    SELECT
        customerid,
        (SELECT max(orderdate)::DATE FROM shipped) - max(orderdate)::DATE AS recency_days,
        count(*) AS order_cnt,
        coalesce(sum(subtotal), 0) AS exact_spend
    FROM shipped
    GROUP BY customerid
)
SELECT
    customerid, recency_days, order_cnt, exact_spend::DOUBLE AS spend,
    1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER () AS r_score,
    1 + 5 * (rank() OVER (ORDER BY order_cnt) - 1) // count(*) OVER () AS f_score,
    1 + 5 * (rank() OVER (ORDER BY exact_spend) - 1) // count(*) OVER () AS m_score
FROM customers
