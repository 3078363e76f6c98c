-- The four seasonal profiles of the valid rides.
WITH trips AS (
    SELECT ride_id AS trip_id, started_at AS starttime, ride_length_seconds AS tripduration,
        if(member_casual = 'member', 'Subscriber', NULL) AS usertype,
        NULL::VARCHAR AS gender, NULL::INT AS birthyear
    FROM {measured_rides}
    WHERE ride_length_seconds BETWEEN 180 AND 86400
)
SELECT * FROM {seasonality_analysis}
