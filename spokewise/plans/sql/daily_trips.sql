-- The trips of every date from the first to the last.
WITH dates AS (
    SELECT unnest(generate_series(min(starttime)::DATE, max(starttime)::DATE, INTERVAL 1 DAY))::DATE
        AS trip_date
    FROM trips
)
SELECT trip_date, count(starttime) AS trips
FROM dates LEFT JOIN trips ON starttime::DATE = trip_date
GROUP BY trip_date
