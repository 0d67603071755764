WITH shipped AS (
    SELECT * FROM order_header WHERE status = 5 AND customerid IS NOT NULL
),
active AS (
    SELECT *, min(month) OVER (PARTITION BY customerid) AS cohort_month
    FROM (SELECT DISTINCT customerid, date_trunc('month', modifieddate)::DATE AS month FROM shipped)
),
cohorts AS (
    SELECT cohort_month, count(DISTINCT customerid) AS cohort_size FROM active GROUP BY ALL
),
cells AS (
    SELECT *, unnest(range(date_diff('month', cohort_month, (SELECT max(month) FROM active)) + 1)) AS months_since
    FROM cohorts
)
SELECT
    cells.cohort_month, months_since, cohort_size,
    count(customerid) AS active_cnt,
    count(customerid) / cohort_size AS retention_rate
FROM cells
LEFT JOIN active
    ON active.cohort_month = cells.cohort_month AND date_diff('month', active.cohort_month, month) = months_since
GROUP BY cells.cohort_month, months_since, cohort_size
