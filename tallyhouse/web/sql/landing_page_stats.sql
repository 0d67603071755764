WITH once AS (
    SELECT * FROM sessions QUALIFY row_number() OVER (PARTITION BY fullvisitorid, visitstarttime) = 1
),
page_views AS (
    SELECT
        split_part(hit.page.pagepath, '?', 1) AS page,
        totals.bounces,
        lag(hit_no) OVER in_session IS NULL AS is_first,
        lead(hit_no) OVER in_session IS NULL AS is_last,
        (lead(hit.time) OVER in_session - hit.time) / 1000 AS seconds
    FROM (SELECT * EXCLUDE (hits), unnest(hits) AS hit, generate_subscripts(hits, 1) AS hit_no FROM once)
    WHERE hit.type = 'PAGE' AND hit.page.pagepath IS NOT NULL
    WINDOW in_session AS (PARTITION BY fullvisitorid, visitstarttime ORDER BY hit_no)
)
SELECT
    page,
    count(*) AS view_cnt,
    count(*) FILTER (is_first) AS entrances,
    count(*) FILTER (is_last) AS exits,
    count(*) FILTER (is_first AND bounces >= 1) * 100 / nullif(entrances, 0) AS bounce_rate,
    avg(seconds) AS avg_seconds
FROM page_views
GROUP BY page
