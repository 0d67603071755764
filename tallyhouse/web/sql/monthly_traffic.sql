SELECT
    date[:6] AS month,
    sum(totals.visits)::BIGINT AS visits,
    sum(totals.pageviews)::BIGINT AS pageviews,
    sum(totals.transactions)::BIGINT AS transactions
FROM sessions
WHERE date BETWEEN '20170101' AND '20170331'
GROUP BY ALL
ORDER BY month
