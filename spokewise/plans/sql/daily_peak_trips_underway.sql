-- The most trips underway at once on each date.
WITH forward AS (
    SELECT * FROM trips WHERE stoptime > starttime
), events AS (
    SELECT unnest([starttime, stoptime]) AS instant, unnest([1, -1]) AS step FROM forward
    UNION ALL
    SELECT unnest(generate_series(min(starttime)::DATE, max(stoptime)::DATE, INTERVAL 1 DAY)), 0
    FROM forward
), levels AS (
    SELECT instant, (sum(sum(step)) OVER (ORDER BY instant))::BIGINT AS underway
    FROM events
    GROUP BY instant
)
SELECT instant::DATE AS trip_date,
    max(underway) AS peak_underway,
    first(instant ORDER BY underway DESC, instant) AS peak_at,
    first(underway ORDER BY instant) AS underway_at_midnight
FROM levels
GROUP BY trip_date
HAVING peak_underway > 0
