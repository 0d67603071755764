SELECT fullvisitorid, visitstarttime, trafficsource.source, totals.*
FROM sessions
WHERE totals.transactions >= 1 AND totals.pageviews <= 5
