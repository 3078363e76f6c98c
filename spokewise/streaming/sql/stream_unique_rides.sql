-- Each valid ride once. Among copies in one batch, that of the last file is kept.
SELECT ride_id, started_at, ended_at, ride_length_seconds, max(source_file) AS source_file
FROM {measured_rides}
WHERE ride_id IS NOT NULL AND ride_length_seconds BETWEEN 180 AND 86400
GROUP BY ALL
