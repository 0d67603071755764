SELECT date[7:] AS table_suffix, fullvisitorid, visitstarttime, trafficsource.source, totals.pageviews
FROM sessions
WHERE starts_with(date, '201707')
