WITH months AS (
    SELECT unnest(generate_series(date_trunc('month', min(modifieddate)), max(modifieddate), INTERVAL 1 MONTH)) AS month
    FROM purchase_order
),
states AS (
    SELECT
        last_day(month) AS month_end, status, totaldue,
        min(modifieddate::DATE) OVER (PARTITION BY month, purchaseorderid) AS opened
    FROM months
    JOIN purchase_order ON modifieddate::DATE <= last_day(month)
    QUALIFY row_number() OVER (PARTITION BY month, purchaseorderid ORDER BY revisionnumber DESC) = 1
)
SELECT
    month_end,
    count(*) FILTER (status = 1) AS pending_cnt,
    coalesce(sum(totaldue) FILTER (status = 1), 0)::DOUBLE AS pending_value,
    max(month_end - opened) FILTER (status = 1) AS oldest_days
FROM states
GROUP BY month_end
