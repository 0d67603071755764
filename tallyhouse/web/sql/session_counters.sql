SELECT fullvisitorid, visitstarttime, trafficsource.source, totals.* FROM sessions
