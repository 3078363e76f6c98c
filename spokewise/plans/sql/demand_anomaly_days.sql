-- Dates far from the median of the same weekday in the weeks around.
WITH dates AS {daily_trips},
wanted AS (
    SELECT *, trip_date + 7 * unnest([-4, -3, -2, -1, 1, 2, 3, 4]) AS peer_date FROM dates
), compared AS (
    SELECT d.trip_date, d.trips, median(peer.trips) AS baseline
    FROM wanted d JOIN dates peer ON peer.trip_date = peer_date
    GROUP BY d.trip_date, d.trips
    HAVING count(*) >= 4 AND baseline >= 1
)
SELECT *, trips / baseline AS ratio, if(trips < baseline, 'low', 'high') AS direction
FROM compared
WHERE trips < baseline / 2 OR trips > baseline * 2
