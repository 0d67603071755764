WITH weeks AS (
    SELECT *, date_trunc('week', strptime(date, '%Y%m%d'))::DATE AS week FROM sessions
),
cohorts AS (
    SELECT fullvisitorid, week AS cohort_week, trafficsource.medium
    FROM weeks
    QUALIFY row_number() OVER (PARTITION BY fullvisitorid ORDER BY date, visitstarttime) = 1
),
cells AS (
    SELECT cohort_week, medium, (week - cohort_week) // 7 AS weeks_since, count(DISTINCT fullvisitorid) AS visitor_cnt
    FROM weeks
    JOIN cohorts USING (fullvisitorid)
    GROUP BY ALL
)
SELECT *, visitor_cnt / max(visitor_cnt) OVER (PARTITION BY cohort_week, medium) AS retention_rate FROM cells
