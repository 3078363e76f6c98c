-- The traffic of every listed or used station.
SELECT station_id, station_name,
    count(*) FILTER (departs) AS departures,
    count(*) FILTER (NOT departs) AS arrivals,
    departures + arrivals AS total_activity,
    arrivals - departures AS net_arrivals,
    count(DISTINCT bikeid) AS distinct_bikes
FROM stations FULL JOIN {trip_ends} USING (station_id)
GROUP BY station_id, station_name
