SELECT fullvisitorid, visitstarttime, strptime(date, '%Y%m%d')::DATE AS day, strftime(day, '%Y%W') AS week FROM sessions
