SELECT fullvisitorid, visitstarttime, strptime(date, '%Y%m%d')::DATE AS day FROM sessions
