SELECT
    trafficsource.source,
    sum(totals.visits)::BIGINT AS total_visits,
    sum(totals.bounces)::BIGINT AS total_bounces,
    total_bounces * 100 / nullif(total_visits, 0) AS bounce_rate
FROM sessions
WHERE date BETWEEN '20170701' AND '20170731'
GROUP BY trafficsource.source
ORDER BY total_visits DESC NULLS LAST
