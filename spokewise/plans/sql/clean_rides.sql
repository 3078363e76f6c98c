-- The valid rides.
SELECT ride_id, rideable_type, started_at, ended_at,
    coalesce(start_station_name, 'Вне станции') AS start_station_name,
    coalesce(end_station_name, 'Вне станции') AS end_station_name,
    member_casual, source_file, ride_length_seconds, year
FROM {measured_rides}
WHERE ride_length_seconds BETWEEN 180 AND 86400
