SELECT fullvisitorid, visitstarttime, date FROM sessions WHERE date BETWEEN '20170101' AND '20170331'
