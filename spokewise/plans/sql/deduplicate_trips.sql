-- One row per trip number.
SELECT trip_id, starttime, stoptime, bikeid, from_station_id, to_station_id,
    greatest(count(trip_id) OVER (PARTITION BY trip_id), 1) AS copies
FROM trips
QUALIFY trip_id IS NULL OR row_number() OVER (
    PARTITION BY trip_id
    ORDER BY stoptime DESC, starttime DESC, bikeid DESC NULLS LAST,
        from_station_id DESC NULLS LAST, to_station_id DESC NULLS LAST
) = 1
