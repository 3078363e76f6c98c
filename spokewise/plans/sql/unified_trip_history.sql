-- Archive and monthly feed in one schema.
WITH history AS (
    SELECT 'archive' AS source, trip_id::VARCHAR AS trip_key, starttime AS started_at,
        stoptime AS ended_at, tripduration AS duration_seconds,
        from_station_id AS start_station_id, to_station_id AS end_station_id,
        CASE usertype WHEN 'Subscriber' THEN 'member' WHEN 'Customer' THEN 'casual'
            ELSE 'unknown' END AS rider_class
    FROM trips
    UNION ALL
    SELECT 'monthly', ride_id, started_at, ended_at, ride_length_seconds, start_station_id,
        end_station_id, if(member_casual IN ('member', 'casual'), member_casual, 'unknown')
    FROM {measured_rides}
)
SELECT *, year(started_at)::INT AS start_year
FROM history
WHERE duration_seconds BETWEEN 180 AND 86400
