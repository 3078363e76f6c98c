-- Each bike's bursts of trips that start at most an hour apart.
WITH marked AS (
    SELECT *, epoch_us(starttime) - epoch_us(lag(starttime) OVER in_order) > 3600e6 AS begins
    FROM {labelled_trips}
    WHERE bikeid IS NOT NULL
    WINDOW in_order AS (PARTITION BY bikeid ORDER BY starttime)
), numbered AS (
    SELECT *, sum(if(begins, 1, 0)) OVER (PARTITION BY bikeid ORDER BY starttime) AS number
    FROM marked
)
SELECT bikeid, min(starttime) AS session_start, max(starttime) AS last_start,
    max(stoptime) AS last_stop, count(*) AS trips,
    coalesce(sum(finite_seconds), 0) AS ridden_seconds
FROM numbered
GROUP BY bikeid, number
