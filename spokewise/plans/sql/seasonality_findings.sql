-- The busiest and quietest groups.
WITH candidates AS (
    SELECT *, unnest(['busiest', 'quietest']) AS extreme
    FROM {seasonality_analysis}
    WHERE total_trips IS NOT NULL
)
SELECT extreme || '_' || profile AS finding, label, total_trips,
    total_trips / nullif(min(total_trips) OVER (PARTITION BY profile), 0) AS ratio_to_quietest
FROM candidates
WHERE finding <> 'quietest_time_period'
QUALIFY row_number() OVER (
    PARTITION BY finding ORDER BY if(extreme = 'busiest', -total_trips, total_trips), ord
) = 1
