-- What each cleaning rule drops from each file.
SELECT source_file,
    count(*) AS rows_read,
    count(*) FILTER (started_at IS NULL OR ended_at IS NULL) AS missing_time,
    count(*) FILTER (ride_length_seconds < 0) AS negative_length,
    count(*) FILTER (ride_length_seconds >= 0 AND ride_length_seconds < 180) AS too_short,
    count(*) FILTER (ride_length_seconds > 86400) AS too_long,
    count(*) FILTER (ride_length_seconds BETWEEN 180 AND 86400) AS kept,
    count(*) FILTER (ride_length_seconds BETWEEN 180 AND 86400
        AND (start_station_name IS NULL OR end_station_name IS NULL)) AS kept_off_station,
    100 * kept / rows_read AS kept_pct
FROM {measured_rides}
GROUP BY source_file
