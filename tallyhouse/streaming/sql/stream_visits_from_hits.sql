WITH once AS (
    SELECT * FROM sessions QUALIFY row_number() OVER (PARTITION BY fullvisitorid, visitstarttime) = 1
),
timed AS (
    SELECT fullvisitorid, visitstarttime * 1000 + hit.time AS ms, hit.type
    FROM (SELECT fullvisitorid, visitstarttime, unnest(hits) AS hit FROM once)
    WHERE hit.time IS NOT NULL
),
gaps AS (
    SELECT *, ms - lag(ms) OVER (PARTITION BY fullvisitorid ORDER BY ms) AS idle FROM timed
)
SELECT
    fullvisitorid,
    min(ms) AS start_ms,
    max(ms) AS end_ms,
    count(*) AS hit_cnt,
    count(*) FILTER (type = 'PAGE') AS pageviews
FROM (SELECT *, count(*) FILTER (idle > 1800000) OVER (PARTITION BY fullvisitorid ORDER BY ms) AS visit FROM gaps)
GROUP BY fullvisitorid, visit
