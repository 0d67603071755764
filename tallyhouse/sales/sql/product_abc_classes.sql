WITH yearly AS (
    SELECT year(modifieddate) AS year, productid, sum(linetotal) AS value
    FROM order_detail
    GROUP BY ALL
    HAVING value > 0
),
ranked AS (
    SELECT
        *,
        row_number() OVER by_value AS sales_rank,
        sum(value) OVER by_value AS so_far,
        sum(value) OVER (PARTITION BY year) AS total
    FROM yearly
    WINDOW by_value AS (PARTITION BY year ORDER BY value DESC, productid)
)
SELECT
    year, productid, value::DOUBLE AS sales_value, sales_rank,
    so_far::DOUBLE / total::DOUBLE AS cumulative_share,
    CASE
        WHEN so_far - value < 0.8 * total THEN 'A'
        WHEN so_far - value < 0.95 * total THEN 'B'
        ELSE 'C'
    END AS abc_class
FROM ranked
