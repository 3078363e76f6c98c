-- Trips, bikes and mean duration per date, week and month.
WITH memberships AS (
    SELECT *,
        unnest(['date', 'week', 'month']) AS grain,
        unnest([strftime(starttime, '%Y-%m-%d'), strftime(starttime, '%Y-W%W'),
            strftime(starttime, '%Y-%m')]) AS period
    FROM {labelled_trips}
)
SELECT grain, period, count(*) AS trips, count(DISTINCT bikeid) AS active_bikes,
    avg(finite_seconds) AS avg_duration
FROM memberships
GROUP BY grain, period
