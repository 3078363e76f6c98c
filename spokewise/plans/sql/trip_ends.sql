-- The departure and the arrival of every trip, where they name a station.
SELECT * FROM (
    SELECT bikeid,
        unnest([from_station_id, to_station_id]) AS station_id,
        unnest([from_station_name, to_station_name]) AS recorded_name,
        unnest([starttime, stoptime]) AS instant,
        unnest([true, false]) AS departs
    FROM trips
)
WHERE station_id IS NOT NULL
