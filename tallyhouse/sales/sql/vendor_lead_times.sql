WITH orders AS (
    FROM purchase_order
    QUALIFY row_number() OVER (PARTITION BY purchaseorderid ORDER BY revisionnumber DESC) = 1
), opened AS (
    SELECT purchaseorderid, min(modifieddate) AS since FROM purchase_order WHERE status = 1 GROUP BY ALL
), leads AS (
    SELECT purchaseorderid, 4 AS status, min(modifieddate)::DATE - min(since)::DATE AS lead_days
    FROM purchase_order JOIN opened USING (purchaseorderid)
    WHERE status = 4 AND modifieddate >= since
    GROUP BY purchaseorderid
), timed AS (
    SELECT *, count(lead_days) OVER (PARTITION BY vendorid ORDER BY lead_days) AS no_slower,
        count(lead_days) OVER (PARTITION BY vendorid) AS all_timed
    FROM orders LEFT JOIN leads USING (purchaseorderid, status)
)
SELECT vendorid, count(*) AS order_cnt, count(*) FILTER (status = 4) AS completed_cnt,
    count(*) FILTER (status = 3) AS rejected_cnt, count(lead_days) AS timed_cnt,
    min(lead_days) FILTER (2 * no_slower >= all_timed) AS median_days,
    min(lead_days) FILTER (10 * no_slower >= 9 * all_timed) AS p90_days
FROM timed
GROUP BY vendorid
