SELECT
    strptime(date, '%Y%m%d')::DATE AS day,
    source,
    count(*) AS session_cnt,
    sum(totals.visits)::BIGINT AS visits,
    sum(totals.pageviews)::BIGINT AS pageviews,
    sum(totals.transactions)::BIGINT AS transactions,
    sum(totals.bounces)::BIGINT AS bounces,
    bounces * 100 / nullif(visits, 0) AS bounce_rate
FROM (SELECT DISTINCT fullvisitorid, visitstarttime, date, trafficsource.source, totals FROM sessions)
GROUP BY day, source
