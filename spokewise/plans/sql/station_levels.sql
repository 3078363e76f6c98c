-- Each station's arrivals minus departures since midnight, at each of its events.
SELECT station_id, instant::DATE AS visit_date, departs,
    sum(if(departs, -1, 1)) OVER (PARTITION BY station_id, instant::DATE ORDER BY instant) AS level
FROM {trip_ends}
