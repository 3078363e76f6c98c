-- Every ride with its outcome.
SELECT ride_id, started_at, ended_at, start_station_name, end_station_name, source_file, year,
    ride_length_seconds,
    CASE WHEN ride_length_seconds IS NULL THEN 'missing_time'
         WHEN ride_length_seconds < 180 THEN 'too_short'
         WHEN ride_length_seconds > 86400 THEN 'too_long'
         ELSE 'kept' END AS outcome
FROM {measured_rides}
