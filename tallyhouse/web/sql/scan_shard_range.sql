SELECT
    date[5:] AS table_suffix,
    count(*) AS row_cnt,
    count(DISTINCT fullvisitorid) AS visitor_cnt,
    sum(totals.pageviews)::BIGINT AS pageviews
FROM sessions
WHERE date BETWEEN '20170101' AND '20170331'
GROUP BY ALL
