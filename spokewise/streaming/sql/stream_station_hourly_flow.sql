-- Departures and arrivals per station and hour.
WITH events AS (
    SELECT unnest([start_station_id, end_station_id]) AS station_id,
        date_trunc('hour', unnest([started_at, ended_at])) AS hour_start,
        unnest([true, false]) AS departs
    FROM {measured_rides}
    WHERE ride_length_seconds BETWEEN 180 AND 86400
)
SELECT station_id, hour_start,
    count(*) FILTER (departs) AS departures,
    count(*) FILTER (NOT departs) AS arrivals,
    arrivals - departures AS net_arrivals
FROM events
WHERE station_id IS NOT NULL
GROUP BY station_id, hour_start
