SELECT fullvisitorid, visitstarttime, strptime(date, '%Y%m%d')::DATE AS day, date[:6] AS month FROM sessions
