SELECT date[:6] AS month, trafficsource.source, sum(totals.bounces) / nullif(sum(totals.visits), 0) AS bounce_share
FROM sessions
GROUP BY ALL
