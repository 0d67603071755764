WITH once AS (
    SELECT * FROM sessions QUALIFY row_number() OVER (PARTITION BY fullvisitorid, visitstarttime) = 1
)
SELECT
    date,
    count(*) AS session_cnt,
    coalesce(sum(len(hits)), 0)::BIGINT AS hit_cnt,
    coalesce(sum(list_sum([len(hit.product) FOR hit IN hits])), 0)::BIGINT AS product_row_cnt,
    count(*) FILTER (exportedat::DATE - strptime(date, '%Y%m%d')::DATE >= 2) AS late_cnt
FROM once
GROUP BY date
